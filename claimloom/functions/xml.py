"""Build and parse the XML bodies of adjudication service commands."""

from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import map_values
from claimloom.plans.lineage import materialize_measured
from claimloom.plans.shipping import ship_package

# The root element of each action's command.
ROOT_ELEMENTS = {
    "negate": "NegateClaim",
    "clear": "ClearClaimFromAdjudication",
    "adjudicate": "AdjudicateClaim",
    "adjudicate_all": "AdjudicateQueue",
}
# Sent instead of a claim ID in adjudicate-all commands.
ADJUDICATION_QUEUE_ID = 2

_LINE_BREAKS = {"\n": "&#10;", "\r": "&#13;"}

# Patterns for the subset of well-formed XML that covers nearly all commands: a root with any attributes, and one
# level of child elements containing only plain text and named entities. Duplicate attribute names are rejected.
_SPACE = r"[ \t\r\n]"
_NAME = r"[A-Za-z][A-Za-z0-9]*+"
_UNSAFE = r"<>&\x00-\x08\x0B-\x1F\x{FFFD}-\x{FFFF}"
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
_DECLARATION = r'<\?xml version="1\.0"(?: encoding="(?:utf|UTF)-(?:8|16)")?\?>'
_ATTRIBUTE = rf'{_SPACE}++(?<key>{_NAME}(?::{_NAME})?)="[^"{_UNSAFE}]*+"(?![^>]*?{_SPACE}\k<key>=)'
_CHILD = rf"<(?<child>{_NAME})(?:{_SPACE}*+/>|>(?:[^{_UNSAFE}]++|{'|'.join(_ENTITIES)})*+</\k<child>>)"
# Exclude roots named InternalId or Username, which would be mistaken for the child elements being extracted.
_FLAT_DOCUMENT = (
    rf"\A(?:{_DECLARATION}{_SPACE}*+)?<(?!InternalId\b|Username\b)({_NAME})(?:{_ATTRIBUTE})*+{_SPACE}*+>"
    rf"(?:{_SPACE}*+{_CHILD})*+{_SPACE}*+</\1>{_SPACE}*+\z"
)


def build_command_body(
    action: Column, claim_id: Column, user: str, namespace: str
) -> Column:
    """Build a command's single-line XML body. Only the ID varies by row, so the rest is escaped once."""
    user = escape(user, _LINE_BREAKS)
    username = f"<Username>{user}</Username>"
    sender = f"<SecurityUserCredential>{user}</SecurityUserCredential>{username}<SendResponse>false</SendResponse>"
    elements_after_id = {
        "negate": f"<Procedures></Procedures>{sender}",
        "clear": sender,
        "adjudicate": sender,
        "adjudicate_all": username,
    }
    prefixes = {
        name: f'<?xml version="1.0"?><{root} xmlns={quoteattr(namespace)}><InternalId>'
        for name, root in ROOT_ELEMENTS.items()
    }
    suffixes = {
        name: f"</InternalId>{elements_after_id[name]}</{root}>"
        for name, root in ROOT_ELEMENTS.items()
    }
    internal_id = F.when(action == "adjudicate_all", ADJUDICATION_QUEUE_ID).otherwise(
        claim_id
    )
    return F.concat(
        map_values(action, prefixes),
        internal_id.cast("string"),
        map_values(action, suffixes),
    )


def extract_claim_id(body: Column) -> Column:
    """Extract the first claim ID with a regex, so that it also works on truncated XML."""
    return F.regexp_extract(body, "<InternalId>([0-9]{1,18})</InternalId>", 1).try_cast(
        "bigint"
    )


def extract_user_name(body: Column) -> Column:
    """Extract the first user name with a regex, or return an empty string if there is none."""
    return F.replace(
        F.regexp_extract(body, "(?s)<Username>(.*?)</Username>", 1),
        F.lit("&amp;"),
        F.lit("&"),
    )


def with_parsed_body(df: DataFrame, body: str) -> DataFrame:
    """Parse `body` into `root`, `internal_id` and `user_name`. Keep the raw body only if malformed (null `root`).

    Flat documents are parsed in the JVM. Only the rest, if any, fall back to a strict Python parser: `from_xml` would
    accept text after the root element, match names case-insensitively and omit the root element's name.
    """
    body_col, root = F.col(body), F.col("_root")

    def extract_child_text(element: str) -> Column:
        text = F.regexp_extract(body_col, f"<{element}(?:{_SPACE}*+/>|>([^<]*+))", 1)
        for entity, character in _ENTITIES.items():
            text = F.replace(text, F.lit(entity), F.lit(character))
        return text.alias(element)

    def get_trimmed_field(element: str) -> Column:
        return F.btrim(F.col("_parsed")[element], F.lit(" \t\r\n"))

    flat_fields = F.struct(
        root.alias("root"),
        extract_child_text("InternalId"),
        extract_child_text("Username"),
    )
    extracted = df.withColumn("_root", F.regexp_extract(body_col, _FLAT_DOCUMENT, 1))
    extracted = extracted.withColumns(
        {"_parsed": F.when(root != "", flat_fields), body: F.when(root == "", body_col)}
    )
    parsed, metrics = materialize_measured(
        extracted.drop("_root"), "bodies", unread=F.count(body)
    )
    if metrics["unread"]:
        ship_package(df.sparkSession)
        parse_udf = F.arrow_udf(
            _parse_strictly, parsed.schema["_parsed"].dataType.toNullable()
        )
        fallback_parsed = parsed.filter(body_col.isNotNull()).withColumn(
            "_parsed", parse_udf(body_col)
        )
        parsed = parsed.filter(body_col.isNull()).unionByName(fallback_parsed)
    return parsed.withColumn(
        body, F.when(F.col("_parsed.root").isNull(), body_col)
    ).select(
        *df.columns,
        "_parsed.root",
        F.regexp_extract(get_trimmed_field("InternalId"), r"\A[0-9]{1,18}\z", 0)
        .try_cast("bigint")
        .alias("internal_id"),
        F.nullif(get_trimmed_field("Username"), F.lit("")).alias("user_name"),
    )


def _parse_strictly(bodies: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {name: pa.string() for name in ("root", "InternalId", "Username")}
    )
    return pa.array(map(_parse, bodies.to_pylist()), result_type)


def _parse(body: str) -> tuple[str, str | None, str | None] | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, _: builder.start(
        name.rpartition(":")[2], {}
    )
    parser.EndElementHandler = lambda name: builder.end(name.rpartition(":")[2])
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    first_text_by_tag = {
        child.tag: "".join(child.itertext()) for child in reversed(root)
    }
    return (
        root.tag,
        first_text_by_tag.get("InternalId"),
        first_text_by_tag.get("Username"),
    )

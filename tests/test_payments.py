"""Tests for payment job output files: extracts, the amount export, remittances and letters."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimloom.payments import extracts, queries
from claimloom.plans.run import RunContext
from claimloom.sources.exports import write_csv_lines
from tests.support import (
    create_dataframe,
    list_part_files,
    collect_sorted_rows,
    write_tables,
)

RUN = RunContext()


def test_csv_export_writes_one_header_per_part_file(spark, tmp_path):
    lines_df = spark.range(4, numPartitions=2).withColumn(
        "csv_line", F.concat("id", F.lit(',"x\ny"'))
    )
    write_csv_lines(lines_df, "id,text", str(tmp_path / "out"))
    assert [file.read_bytes() for file in list_part_files(str(tmp_path))] == [
        b'id,text\r\n0,"x\ny"\r\n1,"x\ny"\r\n',
        b'id,text\r\n2,"x\ny"\r\n3,"x\ny"\r\n',
    ]


PAID_LINES_SQL = """
SELECT coalesce(r.partner_id::VARCHAR, 'DIRECT'), coalesce(provider_number, ''), claim_id, claim_procedure_id,
    round(coalesce(sum(net_payment), 0), 2) AS paid
FROM claim JOIN claim_line USING (claim_id) JOIN result_amount USING (claim_procedure_id)
LEFT JOIN claim_payee y USING (claim_id) LEFT JOIN provider USING (provider_id)
LEFT JOIN payment_partner r ON r.partner_id = y.partner_id
WHERE active GROUP BY 1, 2, 3, 4
QUALIFY sum(paid) OVER (PARTITION BY claim_id) > 0"""


def read_remittance(file):
    """Assert that a remittance file balances and return (partner, payee, claim, line, payment) for each service."""
    interchange_header, group_header, *segments, group_trailer, interchange_trailer = (
        line.split("*") for line in file.read_text().split("~\n")[:-1]
    )
    assert (
        interchange_header[0],
        len("*".join(interchange_header)),
        group_header[0],
        interchange_trailer,
    ) == ("ISA", 105, "GS", ["IEA", "1", interchange_header[13]])
    assert group_trailer == [
        "GE",
        str(sum(segment_id == "ST" for segment_id, *_ in segments)),
        group_header[6],
    ]
    partner = file.parent.name.removeprefix("recipient=")
    services = []
    adjustment_balance = 0
    claim_balance = 0
    for index, (segment_id, *elements) in enumerate(segments):
        if segment_id == "ST":
            start_index, control_number = index, elements[1]
        elif segment_id == "BPR":
            transaction_balance = Decimal(elements[1]) * {"C": 1, "D": -1}[elements[2]]
        elif (segment_id, elements[0]) == ("N1", "PE"):
            payee = elements[3]
        elif segment_id == "CLP":
            assert claim_balance == 0
            claim_id = int(elements[6])
            claim_balance = Decimal(elements[3])
            transaction_balance -= claim_balance
        elif segment_id == "SVC":
            paid_amount = Decimal(elements[2])
            adjustment_balance = Decimal(elements[1]) - paid_amount
            claim_balance = claim_balance - paid_amount
        elif segment_id == "CAS":
            adjustment_balance -= Decimal(elements[2])
        elif (segment_id, elements[0]) == ("REF", "6R"):
            assert adjustment_balance == 0
            services.append((partner, payee, claim_id, int(elements[1]), paid_amount))
        elif segment_id == "SE":
            assert (transaction_balance, claim_balance, elements) == (
                0,
                0,
                [str(index - start_index + 1), control_number],
            )
    return services


def make_posting(line_id, paid_amount, active=True):
    return {
        "claim_procedure_id": line_id,
        "net_payment": Decimal(paid_amount),
        "active": active,
    }


@pytest.fixture
def overpaid_tables(spark, tmp_path):
    # Map each line ID to (negated, billed). Line n belongs to claim n.
    lines = {1: (True, 100), 2: (False, 50), 3: (False, 90), 4: (None, 40)}
    lines |= {
        5: (True, 9),
        6: (False, 9),
        7: (False, None),
        8: (False, 9),
        9: (False, 9),
    }
    payments = [
        (1, 80),
        (1, -70),
        (2, 60),
        (3, 65),
        (4, "45.5"),
        (5, 9),
        (5, -9),
        (6, 9),
        (7, 0),
        (7, 500, False),
    ]
    payments += [(8, 9), (9, 9)]
    return write_tables(
        tmp_path / "data",
        claim=[(claim_id, f"N{claim_id}") for claim_id in lines],
        claim_line=[
            (n, n, 1, negated, "X", billed and Decimal(billed))
            for n, (negated, billed) in lines.items()
        ],
        result_amount=[make_posting(*payment) for payment in payments],
        batch_worklist=[
            (1, 1, 2, 77),
            (2, 1, 77, 3),
            (3, 1, 6, 7),
            (4, 1, 8, 9),
            (5, 1, 9, 8),
        ],
        # Synthetic provider record.
        provider=[(7, "Test Clinic", "0000000007", "000000007", "1 Test Way")],
        claim_payee=[(2, 7, None)],
    )

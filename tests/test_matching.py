"""Tests for contact record matching (entity resolution). All names and contact details are synthetic."""

import random
import string
from claimloom.uploads import matching
from claimloom.uploads.matching import match_members
from tests.support import create_dataframe

CONTACTS_SCHEMA = "file_path string, line_no bigint, name string, email string, phone string, address string"


def match(spark, people):
    """Run matching, assert that each person's records form their own cluster, and return names by member ID."""
    records = [
        (str(person_id), line_no, *record)
        for person_id, contacts in enumerate(people)
        for line_no, record in enumerate(contacts)
    ]
    matched_rows = match_members(
        create_dataframe(spark, CONTACTS_SCHEMA, records)
    ).collect()
    assert sorted(
        (row.file_path, row.line_no, row.member_id, row.member_records)
        for row in matched_rows
    ) == sorted(
        (person_id, line_no, f"{person_id}:0", len(people[int(person_id)]))
        for person_id, line_no, *_ in records
    )
    return {row.member_id: row.member_name for row in matched_rows}


def test_matches_typos_but_not_relatives_or_namesakes(spark):
    email = "mara@mail.example"
    phone = "555-0100"
    address = "1 Test Way, Unit 2"
    mara_records = [
        ("MARA TESTWOOD", email, phone, address),
        ("Mara Testwood ", email, phone, address),
        ("Mara Testwood", email.upper(), None, None),
        ("Testwood, Mara", None, None, "1 test way unit 2"),
        ('Mara "Mo" Téstwood', email, None, "9 New Road"),
        ("Mara Tetswood", None, None, "9 New Road"),
        ("Mara Testwod", email, None, None),
        ("Mara Testwoud", email, None, None),
        (None, email, "(555) 0100", None),
    ]
    people = [
        mara_records,
        [("Jon Testwood", "jon@mail.example", phone, address)],
        [("Mara Testwood", "other@mail.example", phone, "5 Far Lane")],
        [(None, None, phone, address)],
        [("Al Li", None, None, "7 Short St")],
        [("Al Lu", None, None, "7 Short St")],
        [("No Details", None, None, None)],
        [("No Details", None, None, None)],
        [(None, None, None, None)],
        [(None, None, None, None)],
    ]
    assert match(spark, people)["0:0"] == "Mara Testwood"


def test_matches_short_names_on_shared_contact_details_despite_typos(spark):
    contact_details = ("ann@mail.example", "555-0101", "3 Elm Road")
    people = [
        [
            ("Ann Li", *contact_details),
            ("Anm Li", *contact_details),
            ("Ann Li", None, "555 0101", None),
        ],
        [
            ("Bo Park", None, "555-0102", "12 Oak Street"),
            ("Bo Park", None, "555-0102", "12 Oak Stret"),
        ],
        [("Bo Park", None, None, "13 Oak Street")],
        [
            ("Cy Vance", "cy.vance@mail.example", None, None),
            ("Cy Vance", "cy.vance@mial.example", None, None),
        ],
        [("Cy Vance", "cy.vance2@mail.example", None, None)],
        [("Di Ray", None, "555-0103", None), ("DI RAY", None, "(555) 0103", None)],
    ]
    match(spark, people)


def test_matches_injected_typos_with_skewed_addresses(spark, as_if_large):
    rng = random.Random(6)

    def inject_typo(name):
        index = rng.randrange(len(name) - 1)
        letter = rng.choice(string.ascii_lowercase)
        return (
            name[:index]
            + rng.choice(["", letter, letter + name[index]])
            + name[index + 1 :]
        )

    people = []
    for person_id in range(300):
        name = "".join(rng.choices(string.ascii_lowercase, k=12))
        address = "General Delivery" if person_id < 100 else f"{person_id} Test Way"
        spellings = [name] + [inject_typo(name) for _ in range(rng.randrange(3))]
        people.append([(spelling, None, None, address) for spelling in spellings])
    match(spark, people)


def test_household_name_variants_are_not_materialized_or_shuffled(
    spark, as_if_large, monkeypatch
):
    original_connected_components = matching.connected_components
    input_files = []
    plans = []

    def connected_components_spy(edges_df):
        input_files.extend(edges_df.inputFiles())
        plans.append(edges_df._jdf.queryExecution().executedPlan().toString())
        return original_connected_components(edges_df)

    monkeypatch.setattr(matching, "connected_components", connected_components_spy)
    people = [
        [
            (f"{spelling} Testwood{household}", None, None, f"{household} Test Way")
            for spelling in spellings
        ]
        for household in range(100)
        for spellings in (("Mara", "Mraa"), ("Jonathan",))
    ]
    match(spark, people)
    assert input_files and all("claimloom-people" in file for file in input_files)
    assert [plan.count("Exchange") for plan in plans] == [1]

"""Governance and related-party jobs on small filings with hand-written records (made-up content)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import filings


def xml(*facts: tuple[str, str, str]) -> bytes:
    return ("<r>" + "".join(f'<{e} contextRef="{c}">{v}</{e}>' for c, e, v in facts) + "</r>").encode()


TST = xml(
    ("MainD", "ScripCode", "500"), ("MainI", "Symbol", "TST"),
    ("CompComit2", "NameOfCommittee", "Audit"), ("CompComit2", "NameOfCommitteeMembers", "B Member"),
    ("CompComit2", "DateOfAppointmentOfDirectorInCommittee", "2021-02-03"), ("CompComit2", "PositionOfDirectorInCommitteeTwo", "Chair"),
    ("CompComit10", "NameOfCommittee", "Risk"), ("CompComit10", "DateOfCessationOfDirectorInCommittee", "soon"),
    ("MeetingComit1", "NameOfCommittee", "Audit"), ("MeetingComit1", "DatesOfMeetingOfTheCommitteeInTheRelevantQuarter", "2024-05-06"),
    ("MeetingComit2", "DatesOfMeetingOfTheCommitteeInThePreviousQuarter", "2024-02-01"),
    ("MeetingComit2", "NumberOfIndependentDirectorAttendingMeetingOfCommittee", "3"),
    ("CompBOD1_CompComit4", "NameOftheDirector", "D One"), ("MeetingBOD1", "WhetherRequirementOfQuorumMet", "Yes"),
)
PARTY = xml(*[(f"D_RelatedPartyTransaction{i}", "NameOfCounterParty", f"P{i}") for i in (10, 2, 1)])
FILES = [("/f/cg/2024-Q1/TST.xml", TST), ("/f/cg/2024-Q2/TST.xml", xml(("CompComit1", "NameOfCommittee", "Audit"))),
         ("/f/cg/2024-Q1/NONE.xml", TST), ("/f/rpt/2024-Q2/TST.xml", PARTY), ("/f/rpt/2024-Q1/TST.xml", PARTY), ("/f/rpt/2024-Q1/NONE.xml", PARTY)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("filings"))
    spark.createDataFrame(FILES, "path string, content binary").write.parquet(f"{folder}/filings.parquet")
    spark.createDataFrame([(9, "Test Co", "TST")], "company_id long, full_name string, ticker string").write.parquet(f"{folder}/companies.parquet")
    return folder


def test_committee_composition(spark, tables):
    got = {(r["path"][6:13], r["record"]): r for r in filings.xbrl_committee_composition(spark, tables).collect()}
    assert set(got) == {("2024-Q1", 2), ("2024-Q1", 10), ("2024-Q2", 1)}
    audit, risk = got["2024-Q1", 2], got["2024-Q1", 10]
    assert (audit["company_id"], audit["committee_name"], audit["director_name"], audit["position_in_committee"]) == (9, "Audit", "B Member", "Chair")
    assert audit["appointment_date"] == dt.date(2021, 2, 3)
    assert (risk["committee_name"], risk["cessation_date"], risk["director_name"]) == ("Risk", None, None)


def test_committee_meetings(spark, tables):
    got = {r["record"]: r for r in filings.xbrl_committee_meetings(spark, tables).collect()}
    assert [(got[i]["committee_name"], got[i]["meeting_date"], got[i]["meeting_type"]) for i in (1, 2)] == [
        ("Audit", dt.date(2024, 5, 6), "Relevant Quarter"), (None, dt.date(2024, 2, 1), "Previous Quarter")]
    assert got[2]["independent_directors_present"] == 3 and len(got) == 2


def test_records_by_company_are_numbered_in_filing_order(spark, tables):
    rows = filings.governance_by_company(spark, tables).collect()
    committees = sorted((r["ordinal"], r["path"][6:13], r["record"], r["person_or_committee"]) for r in rows if r["source_table"] == "committee_composition")
    assert committees == [(1, "2024-Q1", 2, "B Member"), (2, "2024-Q1", 10, None), (3, "2024-Q2", 1, None)]
    # A context that names two classes belongs to the first of them.
    board = [r for r in rows if r["source_table"] == "board_composition"]
    assert [(r["record"], r["person_or_committee"], r["full_name"], r["ticker"]) for r in board] == [(4, "D One", "Test Co", "TST")]
    assert {r["source_table"]: r["ordinal"] for r in rows if r["source_table"] == "board_meetings"} == {"board_meetings": 1}


def test_export_holds_general_fields_and_records_of_every_file(spark, tables):
    rows = filings.governance_filing_export(spark, tables).filter("path = '/f/cg/2024-Q1/NONE.xml'").collect()
    got = {(r["class"], r["record"], r["element"]): (r["value"], r["first_seq"]) for r in rows}
    assert got["General", 0, "ScripCode"] == ("500", 2) and got["General", 0, "Symbol"] == ("TST", 2)
    assert got["CompComit", 2, "NameOfCommittee"] == ("Audit", 4) and got["CompBOD", 4, "NameOftheDirector"][0] == "D One"
    assert len(got) == len(rows) == 14


def test_related_party_transactions_are_numbered_by_filing_and_number(spark, tables):
    rows = filings.related_party_transactions(spark, tables).collect()
    assert sorted((r["ordinal"], r["path"][7:14], r["transaction_id"], r["counterparty_name"]) for r in rows) == [
        (1, "2024-Q1", 1, "P1"), (2, "2024-Q1", 2, "P2"), (3, "2024-Q1", 10, "P10"),
        (4, "2024-Q2", 1, "P1"), (5, "2024-Q2", 2, "P2"), (6, "2024-Q2", 10, "P10")]
    assert {(r["company_id"], r["full_name"]) for r in rows} == {(9, "Test Co")}

"""XBRL flattening and record pivots on small filings written for the test (made-up content)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import filings as ops
from ledgerline.sources.xbrl import xbrl_facts

CG = b"""<?xml version="1.0" encoding="UTF-8"?>
<x:xbrl xmlns:x="http://example.test/x" xmlns:a="http://example.test/a" xmlns:b="http://example.test/b">
<a:NameOfTheCompany>Test Co</a:NameOfTheCompany>
<a:NameOftheDirector contextRef="CompBOD1">First Name</a:NameOftheDirector>
<b:DateOfAppointmentOfDirector contextRef="CompBOD01">2020-01-02</b:DateOfAppointmentOfDirector>
<a:NameOftheDirector contextRef="CompBOD01">Later Name</a:NameOftheDirector>
<a:NameOftheDirector contextRef="CompBOD2">  Second  </a:NameOftheDirector>
<a:NumberOfDirectorshipInListedEntitiesIncludingThisListedEntity contextRef="CompBOD2">x7</a:NumberOfDirectorshipInListedEntitiesIncludingThisListedEntity>
<a:NameOftheDirector contextRef="CompBOD">No number</a:NameOftheDirector>
<a:Empty contextRef="CompBOD3">   </a:Empty>
<a:NoContext>value</a:NoContext>
<a:DatesOfMeetingIfAnyInTheRelevantQuarter contextRef="MeetingBOD1">2024-05-01</a:DatesOfMeetingIfAnyInTheRelevantQuarter>
<a:DatesOfMeetingInThePreviousQuarter contextRef="MeetingBOD2">2024-02-01</a:DatesOfMeetingInThePreviousQuarter>
<a:DatesOfMeetingIfAnyInTheRelevantQuarter contextRef="MeetingBOD2">2024-05-09</a:DatesOfMeetingIfAnyInTheRelevantQuarter>
<a:WhetherRequirementOfQuorumMet contextRef="MeetingBOD3">Yes</a:WhetherRequirementOfQuorumMet>
</x:xbrl>
"""

TRUNCATED = CG[: len(CG) // 2]


@pytest.fixture(scope="module")
def facts(spark):
    files = spark.createDataFrame(
        [("/f/cg/q/TST.xml", CG), ("/f/cg/q/BAD.xml", TRUNCATED)], "path string, content binary"
    )
    return xbrl_facts(files).cache()


def test_flatten_rules(facts):
    rows = facts.filter("path = '/f/cg/q/TST.xml'").orderBy("seq").collect()
    elements = [(r.element, r.context, r.value) for r in rows]
    assert elements[0] == ("NameOfTheCompany", None, "Test Co")  # kept without a contextRef
    assert ("NameOftheDirector", "CompBOD2", "Second") in elements  # trimmed
    assert all(e != "Empty" and e != "NoContext" for e, _, _ in elements)
    assert [r.seq for r in rows] == sorted(r.seq for r in rows)
    assert rows[0].seq == 2  # the root element is position 1
    bad = facts.filter("path = '/f/cg/q/BAD.xml'").collect()
    assert len(bad) == 1 and bad[0].error and bad[0].seq is None


def test_board_composition(spark, facts):
    loaded = spark.createDataFrame([("/f/cg/q/TST.xml", 9)], "path string, company_id long")
    got = {r.record: r for r in ops.governance_table(facts, loaded, "CompBOD").collect()}
    assert set(got) == {1, 2}
    assert got[1].director_name == "Later Name"  # 01 and 1 are one record; the later value wins
    assert got[1].appointment_date == dt.date(2020, 1, 2)
    assert got[2].directorships_in_listed_entities is None  # does not cast


def test_board_meetings(spark, facts):
    loaded = spark.createDataFrame([("/f/cg/q/TST.xml", 9)], "path string, company_id long")
    got = {r.record: r for r in ops.governance_table(facts, loaded, "MeetingBOD").collect()}
    assert (got[1].meeting_date, got[1].meeting_type) == (dt.date(2024, 5, 1), "Relevant Quarter")
    assert (got[2].meeting_date, got[2].meeting_type) == (dt.date(2024, 2, 1), "Previous Quarter")
    assert (got[3].meeting_date, got[3].meeting_type) == (None, "Relevant Quarter")


def test_manifest(spark, facts):
    files = spark.createDataFrame([("/f/cg/q/TST.xml",), ("/f/cg/q/BAD.xml",), ("/f/cg/q/NONE.xml",)], "path string")
    companies = spark.createDataFrame([(9, "TST"), (10, "BAD")], "company_id long, ticker string")
    got = {r.path: r for r in ops.governance_manifest(facts, files, companies).collect()}
    assert got["/f/cg/q/TST.xml"].status == "loaded" and got["/f/cg/q/TST.xml"].n_board == 2
    assert got["/f/cg/q/TST.xml"].n_board_meetings == 3
    assert got["/f/cg/q/BAD.xml"].status == "malformed" and got["/f/cg/q/BAD.xml"].n_board == 0
    assert got["/f/cg/q/NONE.xml"].status == "unmatched"


RPT = b"""<r xmlns:p="http://example.test/p">
<p:ScripCode>500100</p:ScripCode>
<p:NameOfCounterParty contextRef="D_RelatedPartyTransaction1">Alpha</p:NameOfCounterParty>
<p:AmountOfRelatedPartyTransactionDuringTheReportingPeriod contextRef="D_RelatedPartyTransaction1">1,20,000</p:AmountOfRelatedPartyTransactionDuringTheReportingPeriod>
<p:Anything contextRef="RelatedPartyTransaction_PY1">12.5</p:Anything>
<p:Other contextRef="RelatedPartyTransaction1">7</p:Other>
<p:Other contextRef="RelatedPartyTransaction1">8</p:Other>
</r>"""


def test_related_party_routing(spark):
    files = spark.createDataFrame([("/f/rpt/q/TST.xml", RPT)], "path string, content binary")
    companies = spark.createDataFrame([(9, "TST")], "company_id long, ticker string")
    rows = ops.related_party_transactions(xbrl_facts(files), files, companies).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.company_id, r.transaction_id, r.company_name, r.scrip_code) == (9, 1, "Unknown", "500100")
    assert r.counterparty_name == "Alpha" and r.amount_during_period is None
    assert float(r.amount_previous_year) == 12.5 and float(r.amount_outstanding) == 8


BRSR = b"""<r xmlns:p="http://example.test/p">
<p:A contextRef="Employees_TableA_PermanentEmployeesFemale">3</p:A>
<p:A contextRef="Employees_TableA_OtherThanPermanentEmployeesMale">4</p:A>
<p:A contextRef="Employees_TableA_OtherGender">5</p:A>
<p:B contextRef="Principle3_CSRProjectsAxis1">x</p:B>
<p:C contextRef="CSRProjectsAxis02">y</p:C>
<p:D contextRef="HoldingSubsidiaryAssociateCompanies1">z</p:D>
<p:E contextRef="Unrelated1">w</p:E>
</r>"""


def test_brsr_routing(spark):
    files = spark.createDataFrame([("/f/brsr/y/TST.xml", BRSR)], "path string, content binary")
    got = {(r.dataset, r.grp, r.element): r.value for r in ops.brsr_datasets(xbrl_facts(files)).collect()}
    assert got == {
        ("employees", "Permanent|Female", "A"): "3",
        ("employees", "Other Than Permanent|Male", "A"): "4",
        ("employees", "Overall|Other", "A"): "5",
        ("general", "Principle3_CSRProjectsAxis1", "B"): "x",
        ("csr", "2", "C"): "y",
        ("holdings", "1", "D"): "z",
    }


def test_parser_holds_one_file_of_a_batch_at_a_time():
    import tracemalloc

    import pyarrow as pa

    from ledgerline.sources.xbrl import _flatten

    # Made up for this test: filings that are mostly a long comment.
    content = b"<x><!--" + b"-x" * 100_000 + b"--><ScripCode>1</ScripCode></x>"
    batch = pa.RecordBatch.from_pydict({"path": [f"/cg/{i}.xml" for i in range(100)], "content": [content] * 100})
    tracemalloc.start()
    try:
        facts = sum(out.num_rows for out in _flatten(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert facts == 100 and peak < 10 * len(content)

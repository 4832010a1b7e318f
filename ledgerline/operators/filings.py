"""XBRL facts to typed tables: governance, related-party transactions, sustainability.

A record is (path, n) where n is the trailing digits of a fact's context read
as an integer, so '01' and '1' are the same record; ``path`` is part of the key
because numbers restart in every filing. Within a record the last value in
document order wins per element: a grouped ``max_by(value, seq)`` with the
ordering masked to the element, so every record pivots in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.amounts import AMOUNT, plain_amount
from ledgerline.operators.companies import ticker_index
from ledgerline.sources.xbrl import file_stem

# Governance record classes, tested in this order against the context name.
GOVERNANCE_CLASSES = ["CompBOD", "CompComit", "MeetingBOD", "MeetingComit"]

# Contexts of the governance filing's general section.
GENERAL_CONTEXTS = ["MainD", "MainI"]

# Element to column maps of the four governance tables: (element, column, type).
BOARD_COMPOSITION = [
    ("NameOftheDirector", "director_name", "string"),
    ("DirectorIdentificationNumberOfDirector", "din", "string"),
    ("PermanentAccountNumberOfDirector", "pan", "string"),
    ("PositionOfDirectorInBoardOne", "category", "string"),
    ("PositionOfDirectorInBoardTwo", "designation", "string"),
    ("DateOfAppointmentOfDirector", "appointment_date", "date"),
    ("DateOfReappointmentOfDirector", "reappointment_date", "date"),
    ("DateOfCessationOfDirector", "cessation_date", "date"),
    ("TenureOfDirector", "tenure", "string"),
    ("DateOfBirth", "date_of_birth", "date"),
    ("NumberOfDirectorshipInListedEntitiesIncludingThisListedEntity", "directorships_in_listed_entities", "int"),
    ("NumberOfMembershipsInAuditOrStakeholderCommitteesIncludingThisListedEntity", "memberships_in_committees", "int"),
    (
        "NumberOfPostOfChairpersonInAuditOrStakeholderCommitteeHeldInListedEntitiesIncludingThisListedEntity",
        "chairmanships_in_committees",
        "int",
    ),
    ("ReasonForCessation", "reason_for_cessation", "string"),
]

COMMITTEE_COMPOSITION = [
    ("NameOfCommittee", "committee_name", "string"),
    ("NameOfCommitteeMembers", "director_name", "string"),
    ("DirectorIdentificationNumberOfDirector", "din", "string"),
    ("PositionOfDirectorInCommitteeOne", "category", "string"),
    ("PositionOfDirectorInCommitteeTwo", "position_in_committee", "string"),
    ("DateOfAppointmentOfDirectorInCommittee", "appointment_date", "date"),
    ("DateOfCessationOfDirectorInCommittee", "cessation_date", "date"),
    ("DisclosureOfNotesOnCommitteeTextBlock", "notes", "string"),
]

BOARD_MEETINGS = [
    ("DatesOfMeetingInThePreviousQuarter", "_previous", "string"),
    ("DatesOfMeetingIfAnyInTheRelevantQuarter", "_relevant", "string"),
    ("WhetherRequirementOfQuorumMet", "quorum_met", "string"),
    ("TotalNumberOfDirectorsAsOnDateOfTheMeeting", "directors_on_meeting_date", "int"),
    ("NumberOfDirectorsPresentInMeetingOfBoardOfDirectors", "directors_present", "int"),
    ("NumberOfIndependentDirectorsAttendingTheMeeting", "independent_directors_present", "int"),
    ("MaximumGapBetweenAnyTwoConsecutiveMeetings", "gap_between_meetings_days", "int"),
]

COMMITTEE_MEETINGS = [
    ("NameOfCommittee", "committee_name", "string"),
    ("DatesOfMeetingOfTheCommitteeInThePreviousQuarter", "_previous", "string"),
    ("DatesOfMeetingOfTheCommitteeInTheRelevantQuarter", "_relevant", "string"),
    ("WhetherRequirementOfQuorumMet", "quorum_met", "string"),
    ("TotalNumberOfDirectorsAsOnDateOfTheMeeting", "directors_on_meeting_date", "int"),
    ("NumberOfDirectorPresentInMeetingOfCommitteeAllDirectorsIncludingIndependentDirector", "directors_present", "int"),
    ("NumberOfIndependentDirectorAttendingMeetingOfCommittee", "independent_directors_present", "int"),
    ("MaximumGapBetweenAnyTwoConsecutiveMeetings", "gap_between_meetings_days", "int"),
]

GOVERNANCE_TABLES = {
    "CompBOD": ("board_composition", BOARD_COMPOSITION),
    "CompComit": ("committee_composition", COMMITTEE_COMPOSITION),
    "MeetingBOD": ("board_meetings", BOARD_MEETINGS),
    "MeetingComit": ("committee_meetings", COMMITTEE_MEETINGS),
}


def record_number(context_col: str = "context") -> F.Column:
    """Trailing digits of a context as an integer; NULL when there are none."""
    return F.nullif(F.regexp_extract(F.col(context_col), r"(\d+)$", 1), F.lit("")).try_cast("int")


def parsed_facts(facts: DataFrame) -> DataFrame:
    """Fact rows of files that parsed (error rows removed)."""
    return facts.filter(F.col("error").isNull())


def malformed_files(facts: DataFrame) -> DataFrame:
    """Paths whose XML did not parse, with the parser's message."""
    return facts.filter(F.col("error").isNotNull()).groupBy("path").agg(F.min("error").alias("error"))


def governance_records(facts: DataFrame) -> DataFrame:
    """Facts with a non-empty context, classed by the first matching record class and numbered."""
    cls = F.lit(None).cast("string")
    for name in reversed(GOVERNANCE_CLASSES):
        cls = F.when(F.col("context").contains(name), F.lit(name)).otherwise(cls)
    rows = parsed_facts(facts).filter(F.col("context").isNotNull())
    return rows.select(
        "path", "seq", "element", "value", cls.alias("class"), record_number().alias("record")
    ).filter(F.col("class").isNotNull() & F.col("record").isNotNull())


def pivot_records(records: DataFrame, keys: list[str], elements: list[tuple[str, str, str]]) -> DataFrame:
    """One row per key with the last value (in document order) of each listed element, typed."""
    fields = []
    for element, column, dtype in elements:
        raw = f"max_by(value, CASE WHEN element = '{element}' THEN seq END)"
        typed = raw if dtype == "string" else (
            f"try_to_date({raw}, 'yyyy-MM-dd')" if dtype == "date" else f"try_cast({raw} AS {dtype})"
        )
        fields.append(f"'{column}', {typed}")
    fields.append("'first_seq', min(seq)")
    # One struct expression holding every element's aggregate: a single call to build.
    row = F.expr("named_struct(" + ", ".join(fields) + ")").alias("_r")
    return records.groupBy(*keys).agg(row).select(*keys, "_r.*")


def resolve_companies(files: DataFrame, companies: DataFrame) -> DataFrame:
    """Company id per file from its stem, by exact (case-sensitive) ticker; NULL if none matches."""
    index = ticker_index(companies).withColumnRenamed("ticker", "_stem")
    return files.withColumn("_stem", file_stem("path")).join(index, "_stem", "left").drop("_stem")


def governance_table(facts: DataFrame, loaded: DataFrame, record_class: str) -> DataFrame:
    """One governance table for the loaded files (path, company_id) in ``loaded``."""
    _, elements = GOVERNANCE_TABLES[record_class]
    records = governance_records(facts).filter(F.col("class") == record_class)
    records = records.join(loaded.select("path"), "path", "left_semi")
    wide = pivot_records(records, ["path", "record"], elements)
    wide = wide.join(loaded.select("path", "company_id"), "path", "inner")
    columns = [c for _, c, _ in elements if not c.startswith("_")]
    if record_class in ("MeetingBOD", "MeetingComit"):
        meeting = [
            F.try_to_date(F.coalesce("_previous", "_relevant"), "yyyy-MM-dd").alias("meeting_date"),
            F.when(F.col("_previous").isNotNull(), F.lit("Previous Quarter")).otherwise(F.lit("Relevant Quarter")).alias("meeting_type"),
        ]
        head = ["committee_name"] if record_class == "MeetingComit" else []
        rest = [c for c in columns if c not in head]
        return wide.select("path", "company_id", F.col("record").cast("int"), *head, *meeting, *rest)
    return wide.select("path", "company_id", F.col("record").cast("int"), *columns)


def board_changes(board: DataFrame, loaded: DataFrame) -> DataFrame:
    """Who joined and who left each company's board between a filed quarter and the one filed before it.

    ``board`` is the board composition of the filings in ``loaded`` (path,
    company_id). A quarter is the folder below ``/cg/``, and all its filings
    count together. Directors go by ``din`` and sit until a cessation is filed.
    """
    quarter = F.regexp_extract("path", "/cg/([^/]+)/", 1).alias("quarter")
    in_order = Window.partitionBy("company_id").orderBy("quarter")
    filed = loaded.select("company_id", quarter).filter("quarter != ''").distinct().withColumns(
        {"previous_quarter": F.lag("quarter").over(in_order), "next_quarter": F.lead("quarter").over(in_order)})
    seats = board.filter("din IS NOT NULL AND cessation_date IS NULL").groupBy("company_id", quarter, "din").agg(F.min("director_name").alias("director_name"))
    # A seat takes part in two comparisons: with the quarter before, and with the one after.
    compared = seats.join(filed, ["company_id", "quarter"]).selectExpr(
        "company_id", "din", "director_name", """inline(array(
            named_struct('quarter', quarter, 'previous_quarter', previous_quarter, 'change', 'joined'),
            named_struct('quarter', next_quarter, 'previous_quarter', quarter, 'change', 'left')))""",
    ).filter("quarter IS NOT NULL AND previous_quarter IS NOT NULL")
    return compared.groupBy("company_id", "quarter", "din", "previous_quarter").agg(
        F.count("*").alias("n"), F.min("change").alias("change"), F.min("director_name").alias("director_name")
    ).filter("n = 1").drop("n")


def governance_manifest(facts: DataFrame, files: DataFrame, companies: DataFrame) -> DataFrame:
    """Per governance file: company, status (malformed, unmatched, loaded) and records per table."""
    bad = malformed_files(facts).select("path", F.lit(True).alias("malformed"))
    resolved = resolve_companies(files.select("path"), companies).join(bad, "path", "left")
    state = (
        F.when(F.coalesce(F.col("malformed"), F.lit(False)), F.lit("malformed"))
        .when(F.col("company_id").isNull(), F.lit("unmatched"))
        .otherwise(F.lit("loaded"))
    )
    resolved = resolved.withColumn("status", state)
    records = governance_records(facts).select("path", "class", "record").distinct()
    counts = records.groupBy("path").agg(
        *[F.count(F.when(F.col("class") == c, True)).cast("int").alias(n) for c, n in
          zip(GOVERNANCE_CLASSES, ["n_board", "n_committee", "n_board_meetings", "n_committee_meetings"])]
    )
    out = resolved.join(counts, "path", "left")
    cols = []
    for n in ["n_board", "n_committee", "n_board_meetings", "n_committee_meetings"]:
        cols.append(F.when(F.col("status") == "loaded", F.coalesce(F.col(n), F.lit(0))).otherwise(F.lit(0)).cast("int").alias(n))
    return out.select("path", "company_id", "status", *cols)


def governance_export(facts: DataFrame) -> DataFrame:
    """General fields (class 'General', record 0) and classified records in long form."""
    parsed = parsed_facts(facts).filter(F.col("context").isNotNull())
    general = parsed.filter(F.col("context").isin(GENERAL_CONTEXTS)).select(
        "path", F.lit("General").alias("class"), F.lit(0).alias("record"), "element", "value", "seq"
    )
    classed = governance_records(facts).select("path", "class", "record", "element", "value", "seq")
    both = general.unionByName(classed)
    per_element = both.groupBy("path", "class", "record", "element").agg(F.max_by("value", "seq").alias("value"))
    first = both.groupBy("path", "class", "record").agg(F.min("seq").alias("first_seq"))
    return per_element.join(first, ["path", "class", "record"], "inner").select(
        "path", "class", F.col("record").cast("int"), "element", "value", "first_seq"
    )


# Related-party columns read by element name from 'D_' contexts: (element, column).
RPT_TEXT = [
    ("NameOfCounterParty", "counterparty_name"),
    ("PANOfCounterParty", "counterparty_pan"),
    ("RelationshipOfTheCounterpartyWithTheListedEntityOrItsSubsidiary", "relationship"),
    ("TypeOfRelatedPartyTransaction", "transaction_type"),
]
RPT_AMOUNTS = [
    ("AmountOfRelatedPartyTransactionDuringTheReportingPeriod", "amount_during_period"),
    ("ValueOfTheRelatedPartyTransactionAsApprovedByTheAuditCommittee", "approved_value"),
    ("AmountOfRelatedPartyTransaction_PreviousYear", "amount_previous_year"),
    ("AmountOfRelatedPartyTransaction_Outstanding", "amount_outstanding"),
]

RPT_COLUMNS = [
    "path", "company_id", "transaction_id", "company_name", "scrip_code", "counterparty_name", "counterparty_pan",
    "relationship", "transaction_type", "amount_during_period", "approved_value", "amount_previous_year",
    "amount_outstanding",
]


def _transaction_values(parsed: DataFrame) -> DataFrame:
    """Values of numbered transactions by ``field``: the element, or the amount that the context stands for."""
    context = F.col("context")
    field = (
        F.when(context.startswith("D_"), F.col("element"))
        .when(context.startswith("RelatedPartyTransaction_PY"), F.lit("AmountOfRelatedPartyTransaction_PreviousYear"))
        .otherwise(F.lit("AmountOfRelatedPartyTransaction_Outstanding"))
    )
    return parsed.filter(context.isNotNull()).select(
        "path", "seq", "value", field.alias("field"),
        F.nullif(F.regexp_extract(context, r"(\d+)$", 1), F.lit("")).try_cast("bigint").alias("transaction_id"),
    ).filter(F.col("transaction_id").isNotNull())


def _transaction_rows(values: DataFrame, text: list[tuple[str, str]], amounts: list[tuple[str, str]]) -> DataFrame:
    """One row per filing and transaction number with the last value of each (field, column) asked for."""
    aggs = [F.max_by("value", F.when(F.col("field") == e, F.col("seq"))).alias(c) for e, c in text + amounts]
    wide = values.groupBy("path", "transaction_id").agg(*aggs)
    return wide.withColumns({c: plain_amount(F.col(c)).cast(AMOUNT) for _, c in amounts})


def _with_filer(rows: DataFrame, parsed: DataFrame, files: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the filer's ``company_name`` and ``scrip_code`` as filed, and its ``company_id``."""
    filer = parsed.groupBy("path").agg(*[
        F.coalesce(F.min_by("value", F.when(F.col("element") == element, F.col("seq"))), F.lit("Unknown")).alias(column)
        for element, column in (("NameOfTheCompany", "company_name"), ("ScripCode", "scrip_code"))
    ])
    return rows.join(filer, "path", "left").join(resolve_companies(files.select("path"), companies), "path", "left")


def related_party_transactions(facts: DataFrame, files: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per parsed filing and transaction number, amounts routed by context."""
    parsed = parsed_facts(facts)
    rows = _transaction_rows(_transaction_values(parsed), RPT_TEXT, RPT_AMOUNTS)
    return _with_filer(rows, parsed, files, companies).select(*RPT_COLUMNS)


# Columns of the long-lived transaction table, beside path, company_id and TransactionID. Amounts are numbers.
RPT_TABLE_AMOUNTS = [
    "AmountOfRelatedPartyTransactionDuringTheReportingPeriod",
    "AmountOfRelatedPartyTransaction_Outstanding",
    "AmountOfRelatedPartyTransaction_PreviousYear",
    "ValueOfTheRelatedPartyTransactionAsApprovedByTheAuditCommittee",
]
RPT_TABLE_TEXT = [
    "NameOfCounterParty",
    "RelationshipOfTheCounterpartyWithTheListedEntityOrItsSubsidiary",
    "TypeOfRelatedPartyTransaction",
    "DetailsOfOtherRelatedPartyTransaction",
    "RemarksOnApprovalByAuditCommittee",
    "NameOfListedEntityOrSubsidiaryEnteringIntoTheTransaction",
    "CompanyName",
    "ScripCode",
    "RelatedPartyTransactionExplanatory",
    "NatureOfTheLoansOrInterCorporateDepositsOrAdvancesOrInvestments",
    "IROfLoansOrInterCorporateDepositsOrAdvancesOrInvestments",
    "TenureOfLoansOrInterCorporateDepositsOrAdvancesOrInvestments",
    "TypeOfOfLoansOrICDOrAdvancesOrInvestmentsSecuredOrUnsecured",
    "PurposeOfUtilisationOfTheUltimateRecipientOfFundsForEndusage",
    "NatureOfFinancialIndebtedness",
    "CostOfFinancialIndebtedness",
    "TenureOfFinancialIndebtedness",
    "PANOfListedEntityOrSubsidiaryEnteringIntoTheTransaction",
    "PANOfCounterParty",
]
RPT_TABLE_SCHEMA = ", ".join([
    "path string", "company_id bigint", "TransactionID bigint",
    *(f"{c} {AMOUNT}" for c in RPT_TABLE_AMOUNTS), *(f"{c} string" for c in RPT_TABLE_TEXT),
])

# Filed elements whose column in the table has a shorter name.
RPT_RENAMED = {
    "InterestRateOfLoansOrInterCorporateDepositsOrAdvancesOrInvestments":
        "IROfLoansOrInterCorporateDepositsOrAdvancesOrInvestments",
    "TypeOfOfLoansOrInterCorporateDepositsOrAdvancesOrInvestmentsSecuredOrUnsecured":
        "TypeOfOfLoansOrICDOrAdvancesOrInvestmentsSecuredOrUnsecured",
    "PurposeForWhichTheFundsWillBeUtilisedByTheUltimateRecipientOfFundsForEndusage":
        "PurposeOfUtilisationOfTheUltimateRecipientOfFundsForEndusage",
}

# Columns of the table that describe the filing, not the transaction.
_RPT_FILING_COLUMNS = {"path": "path", "company_id": "company_id", "transaction_id": "TransactionID",
                       "company_name": "CompanyName", "scrip_code": "ScripCode"}


def conformed_transactions(facts: DataFrame, files: DataFrame, companies: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Related-party transactions in the columns of ``table``, and the filed elements it has no column for.

    Elements are renamed where the table has another name for them; a column
    of the table that no element fills is NULL. Decimal columns read plain
    numbers only. The second result counts the values of each ``element`` left out.
    """
    parsed = parsed_facts(facts)
    values = _transaction_values(parsed).replace(RPT_RENAMED, subset="field")
    filled = [f for f in table.schema if f.name not in _RPT_FILING_COLUMNS.values()]
    amounts = [(f.name, f.name) for f in filled if isinstance(f.dataType, DecimalType)]
    text = [(f.name, f.name) for f in filled if not isinstance(f.dataType, DecimalType)]
    rows = _with_filer(_transaction_rows(values, text, amounts), parsed, files, companies)
    dropped = values.filter(~F.col("field").isin([f.name for f in filled])).groupBy(F.col("field").alias("element"))
    return rows.withColumnsRenamed(_RPT_FILING_COLUMNS).select(*table.columns), dropped.agg(F.count("*").alias("n_values"))


def transaction_columns(rows: DataFrame) -> DataFrame:
    """Rows of the transaction table in long form: one row per transaction and column, NULLs included."""
    cells = [
        F.struct(
            F.lit(c).alias("column_name"), "company_id",
            (F.lit(None) if c in RPT_TABLE_AMOUNTS else F.col(c)).cast("string").alias("text_value"),
            (F.col(c) if c in RPT_TABLE_AMOUNTS else F.lit(None)).cast(AMOUNT).alias("amount"),
        )
        for c in RPT_TABLE_AMOUNTS + RPT_TABLE_TEXT
    ]
    return rows.select("path", F.col("TransactionID").alias("transaction_id"), F.inline(F.array(*cells)))


def brsr_datasets(facts: DataFrame) -> DataFrame:
    """Sustainability facts routed to employees, general, holdings or csr, last value per group."""
    ctx = F.col("context")
    dataset = (
        F.when(ctx.contains("Employees_TableA"), F.lit("employees"))
        .when(ctx.contains("Main") | ctx.contains("Principle"), F.lit("general"))
        .when(ctx.contains("HoldingSubsidiaryAssociateCompanies"), F.lit("holdings"))
        .when(ctx.contains("CSRProjectsAxis"), F.lit("csr"))
    )
    emp_type = (
        F.when(ctx.contains("OtherThanPermanentEmployees"), F.lit("Other Than Permanent"))
        .when(ctx.contains("PermanentEmployees"), F.lit("Permanent"))
        .otherwise(F.lit("Overall"))
    )
    gender = (
        F.when(ctx.contains("Female"), F.lit("Female"))
        .when(ctx.contains("Male"), F.lit("Male"))
        .when(ctx.contains("OtherGender"), F.lit("Other"))
        .otherwise(F.lit("Total"))
    )
    rows = parsed_facts(facts).filter(ctx.isNotNull()).withColumn("dataset", dataset).filter(F.col("dataset").isNotNull())
    grp = (
        F.when(F.col("dataset") == "employees", F.concat_ws("|", emp_type, gender))
        .when(F.col("dataset") == "general", ctx)
        .otherwise(record_number().cast("string"))
    )
    rows = rows.withColumn("grp", grp).filter(F.col("grp").isNotNull())
    return rows.groupBy("path", "dataset", "grp", "element").agg(F.max_by("value", "seq").alias("value"))

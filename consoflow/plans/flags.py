"""Jobs on the scope inputs: building flag tables and checking the flag sheets.

Repeated flag keys multiply postings and flags other than exactly 0 or 1
never act, so these reports show where the delivered sheets and the scope
report would make the consolidation behave unexpectedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import format_period_text, parse_period_text
from consoflow.operators.lookups import bounded_broadcast
from consoflow.operators.scope import (
    build_entity_flags,
    build_partner_flags,
    entity_month_grid,
    master_entities,
    promote_header,
    resolve_flags,
)
from consoflow.sources.tables import read_table


def entity_master_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity master with its header row promoted: sheet_row, Code, Name, Level Type, Parent."""
    return promote_header(read_table(spark, tables_dir, "entity_master"))


def entity_month_grid_job(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every master row with every month of the flag calendar, default flag 0."""
    return entity_month_grid(entity_master_header(spark, tables_dir), config.flag_calendar_start, config.flag_calendar_end)


def entity_flag_build(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entity flags built from master and scope report, repeats kept."""
    return build_entity_flags(entity_master_header(spark, tables_dir), read_table(spark, tables_dir, "scope_report"), config)


def entity_flag_resolve(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Built entity flags resolved to one flag per entity and month."""
    return resolve_flags(entity_flag_build(spark, tables_dir, config)).select(
        "Period", "Level", "ConsoFlagFinal", "Period_Level"
    )


def partner_flag_build(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner flags built from the scope report, keyed by company code and month."""
    return build_partner_flags(read_table(spark, tables_dir, "scope_report"), config)


def scope_period_text(spark, tables_dir) -> DataFrame:
    """Scope-report months as dd/MM/yyyy text and parsed back."""
    periods = read_table(spark, tables_dir, "scope_report").where(F.col("Period").isNotNull()).select("Period").distinct()
    text = format_period_text("Period")
    return periods.select("Period", text.alias("period_text"), parse_period_text(text).alias("reparsed"))


def scope_report_conflicts(spark, tables_dir) -> DataFrame:
    """Entity-months stated more than once in the scope report."""
    report = read_table(spark, tables_dir, "scope_report")
    return (
        report.groupBy("Period", "Level")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("Amount").alias("flags"),
            F.min("Amount").alias("min_flag"),
            F.max("Amount").alias("max_flag"),
        )
        .where(F.col("rows") >= 2)
    )


def _duplicate_keys(flags: DataFrame, key: str, flag: str) -> DataFrame:
    return (
        flags.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(flag).alias("distinct_flags"))
        .where(F.col("rows") >= 2)
    )


def duplicate_entity_flags(spark, tables_dir) -> DataFrame:
    """Entity-month keys present more than once in the entity flag sheet."""
    return _duplicate_keys(read_table(spark, tables_dir, "entity_flag_sheet"), "Period_Level", "ConsoFlagFinal")


def duplicate_partner_flags(spark, tables_dir) -> DataFrame:
    """Partner-month keys present more than once in the partner flag sheet."""
    return _duplicate_keys(read_table(spark, tables_dir, "partner_flag_sheet"), "Period_Partner", "ConsoFlag")


def _inert(flags: DataFrame, sheet: str, key: str, flag: str) -> DataFrame:
    k, f = F.col(key), F.col(flag)
    return flags.where(k.isNull() | ~F.coalesce(f.isin(0.0, 1.0), F.lit(False))).select(
        F.lit(sheet).alias("sheet"), k.alias("flag_key"), f.alias("flag")
    )


def invalid_flag_rows(spark, tables_dir) -> DataFrame:
    """Flag-sheet rows that can never act: a null key, or a flag neither 0 nor 1."""
    entity = _inert(read_table(spark, tables_dir, "entity_flag_sheet"), "entity", "Period_Level", "ConsoFlagFinal")
    partner = _inert(read_table(spark, tables_dir, "partner_flag_sheet"), "partner", "Period_Partner", "ConsoFlag")
    return entity.unionByName(partner)


def shared_company_codes(spark, tables_dir) -> DataFrame:
    """Company codes that more than one entity carries in the scope report.

    Rows are first reduced to distinct (code, entity) pairs, so the name list
    of a code holds each entity once.
    """
    report = read_table(spark, tables_dir, "scope_report").where(
        F.col("Company_Code").isNotNull() & F.col("Level").isNotNull()
    )
    pairs = report.groupBy("Company_Code", "Level").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy(F.col("Company_Code").alias("company_code"))
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.array_sort(F.collect_list("Level")).alias("names"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("entities") >= 2)
    )


def _flag_differences(sheet: DataFrame, built: DataFrame, key: str) -> DataFrame:
    """Keys whose largest non-null flag differs between two sources.

    Both sides are stacked and grouped once, so a null key is one group and
    no outer join is needed.
    """
    stacked = sheet.select(key, F.col("flag").alias("sheet_flag"), F.lit(None).cast("double").alias("built_flag"))
    stacked = stacked.unionByName(
        built.select(key, F.lit(None).cast("double").alias("sheet_flag"), F.col("flag").alias("built_flag"))
    )
    per_key = stacked.groupBy(key).agg(F.max("sheet_flag").alias("sheet_flag"), F.max("built_flag").alias("built_flag"))
    return per_key.where(~F.col("sheet_flag").eqNullSafe(F.col("built_flag")))


def entity_flag_differences(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entity keys whose delivered flag differs from the flag built from master and report."""
    sheet = read_table(spark, tables_dir, "entity_flag_sheet").select(
        "Period_Level", F.col("ConsoFlagFinal").alias("flag")
    )
    built = entity_flag_resolve(spark, tables_dir, config).select("Period_Level", F.col("ConsoFlagFinal").alias("flag"))
    return _flag_differences(sheet, built, "Period_Level")


def partner_flag_differences(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner keys whose delivered flag differs from the flag built from the scope report."""
    sheet = read_table(spark, tables_dir, "partner_flag_sheet").select("Period_Partner", F.col("ConsoFlag").alias("flag"))
    built = partner_flag_build(spark, tables_dir, config).select("Period_Partner", F.col("ConsoFlag").alias("flag"))
    return _flag_differences(sheet, built, "Period_Partner")


# Period keys end in '_yyyy_MM'; the text before that suffix is the entity or code.
_KEY_PATTERN = r"(?s)^(.*)_([0-9]{4})_([0-9]{2})$"


def split_period_key(key_col: str, id_as: str) -> list:
    """Columns (id, month start) of a ``<id>_<yyyy>_<MM>`` key; null when it does not parse."""
    k = F.col(key_col)
    ok = k.rlike(_KEY_PATTERN)
    ident = F.when(ok, F.regexp_extract(k, _KEY_PATTERN, 1))
    month = F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.regexp_extract(k, _KEY_PATTERN, 2).cast("int"),
            F.regexp_extract(k, _KEY_PATTERN, 3).cast("int"),
            F.lit(1), F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )
    return [ident.alias(id_as), month.alias("month")]


def entity_scope_changes(spark, tables_dir) -> DataFrame:
    """Months in which an entity's delivered flag differs from the previous month's."""
    sheet = read_table(spark, tables_dir, "entity_flag_sheet").where(F.col("Period_Level").isNotNull())
    usable = F.when(F.col("ConsoFlagFinal").isin(0.0, 1.0), F.col("ConsoFlagFinal"))
    per_key = sheet.groupBy("Period_Level").agg(
        F.min(usable).alias("lo"), F.max(usable).alias("hi")
    ).where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi")))
    flags = per_key.select(*split_period_key("Period_Level", "Level"), F.col("lo").alias("flag")).where(
        F.col("month").isNotNull()
    )
    prev = flags.select(
        F.col("Level"), F.add_months("month", 1).alias("month"), F.col("flag").alias("from_flag")
    )
    return (
        flags.join(prev, ["Level", "month"])
        .where(F.col("flag") != F.col("from_flag"))
        .select("Level", "month", "from_flag", F.col("flag").alias("to_flag"))
    )


def entity_codes(header_rows: DataFrame) -> DataFrame:
    """Name -> Code of the master (first row of a repeated name; null codes map nothing)."""
    return master_entities(header_rows).where(F.col("Code").isNotNull()).select("Name", "Code")


def partner_scope_conflicts(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner-months flagged for elimination whose company is out of scope that month."""
    codes = bounded_broadcast(entity_codes(entity_master_header(spark, tables_dir)), config.broadcast_row_limit)
    acting = read_table(spark, tables_dir, "partner_flag_sheet").where(
        (F.col("ConsoFlag") == 1.0) & F.col("Period_Partner").rlike(_KEY_PATTERN)
    )
    acting = acting.select(
        "Period_Partner",
        F.regexp_extract("Period_Partner", _KEY_PATTERN, 1).alias("Code"),
        F.expr("substring(Period_Partner, -8, 8)").alias("suffix"),
    ).distinct()
    named = acting.join(codes, "Code").select(
        "Period_Partner", F.col("Name").alias("LevelName"), F.concat("Name", "suffix").alias("Period_Level")
    )
    out_of_scope = read_table(spark, tables_dir, "entity_flag_sheet").where(F.col("ConsoFlagFinal") == 0.0)
    return named.join(out_of_scope.select("Period_Level"), "Period_Level", "left_semi").select(
        "Period_Partner", "LevelName", "Period_Level"
    ).distinct()


def entity_master_issues(spark, tables_dir) -> DataFrame:
    """Entity master rows that are blank, repeated, padded or name an unknown parent."""
    rows = entity_master_header(spark, tables_dir)

    def empty(c):
        return F.col(f"`{c}`").isNull() | (F.col(f"`{c}`") == "")

    blank = rows.where(empty("Code") & empty("Name") & empty("Level Type") & empty("Parent")).select(
        "sheet_row", F.lit("blank").alias("issue"), "Name"
    )
    repeated_names = rows.where(F.col("Name").isNotNull()).groupBy("Name").count().where(F.col("count") >= 2)
    repeated = rows.join(repeated_names.select("Name"), "Name", "left_semi").select(
        "sheet_row", F.lit("repeated_name").alias("issue"), "Name"
    )
    padded = rows.where(F.col("Name") != F.trim("Name")).select("sheet_row", F.lit("padded_name").alias("issue"), "Name")
    names = rows.where(F.col("Name").isNotNull()).select(F.col("Name").alias("Parent")).distinct()
    unknown = (
        rows.where(F.col("Parent").isNotNull() & (F.col("Parent") != ""))
        .join(names, "Parent", "left_anti")
        .select("sheet_row", F.lit("unknown_parent").alias("issue"), "Name")
    )
    return blank.unionByName(repeated).unionByName(padded).unionByName(unknown)

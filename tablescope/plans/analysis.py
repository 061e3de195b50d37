"""The automated analysis of one table, in stages.

Stages run in this order: quality (summary, roles, date columns, missing
values and advice, outlier counts, then cleaning), profile, features, insights,
tests, and dashboard data with the executive summary. The cleaned table is
saved once and every later stage reads it, so the raw input is scanned only by
the quality stage and the cleaning job.

Each stage returns its result tables by name; ``findings`` flattens them into
one long table (stage, step, subject, measure, value, label) that can be
stored, compared between runs or rendered.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import NUMERIC, numeric_columns, q, timestamp_columns, type_class
from tablescope.operators import charts, clean, features, outliers, profile, questions, segments, significance, trends
from tablescope.operators.profile import KEY_WORDS, METRIC_EXTRA_WORDS, METRIC_HINT_WORDS, _has_word
from tablescope.operators.segments import HEADLINE_WORDS
from tablescope.plans.tables import load
from tablescope.sources.csv import read_csv
from tablescope.sources.jdbc import read_jdbc_table
from tablescope.sources.sinks import write_csv
from tablescope.workspace import work_path

FINDINGS_SCHEMA = "stage string, step string, subject string, measure string, value double, label string"


@dataclass
class Roles:
    """The columns the analysis works on; any may be None."""

    metric: str | None
    dimension: str | None
    date: str | None
    dimensions: tuple[str, ...] = ()


def choose_roles(df: DataFrame, max_distinct: int = 50) -> Roles:
    """Metric: the first headline numeric column (revenue, sales, amount,
    value), else the first metric column, else the first numeric column that
    is not a key. Dimensions: string columns with fewer than ``max_distinct``
    values. Date: the first timestamp column, else the first ISO date text
    column."""
    nums = numeric_columns(df)
    metric = next((c for c in nums if _has_word(c, HEADLINE_WORDS)), None)
    metric = metric or next((c for c in nums if _has_word(c, METRIC_HINT_WORDS) or _has_word(c, METRIC_EXTRA_WORDS)), None)
    metric = metric or next((c for c in nums if not _has_word(c, KEY_WORDS)), None)
    dims = tuple(segments.dimension_columns(df, max_distinct))
    date = next(iter(timestamp_columns(df)), None)
    if date is None:
        found = profile.detect_date_columns(df).orderBy("position").first()
        date = found["column_name"] if found else None
    return Roles(metric, dims[0] if dims else None, date, dims)


def findings(df: DataFrame, stage: str, step: str, subject: str | None = None) -> DataFrame:
    """Flatten a result table: one row per cell, numeric cells in ``value``
    and other cells in ``label``; ``subject`` names the key column."""
    cells = []
    for f in df.schema.fields:
        if f.name == subject:
            continue
        is_num = type_class(f.dataType) == NUMERIC or isinstance(f.dataType, T.BooleanType)
        value = q(f.name).cast("double") if is_num else F.lit(None).cast("double")
        label = F.lit(None).cast("string") if is_num else q(f.name).cast("string")
        cells.append(F.struct(F.lit(f.name).alias("measure"), value.alias("value"), label.alias("label")))
    subj = q(subject).cast("string") if subject else F.lit(None).cast("string")
    return df.select(
        F.lit(stage).alias("stage"),
        F.lit(step).alias("step"),
        subj.alias("subject"),
        F.explode(F.array(*cells)).alias("cell"),
    ).select("stage", "step", "subject", "cell.measure", "cell.value", "cell.label")


_METRICS, _GROUPS, _MONTHS = "no metric columns", "no metric with a dimension", "no metric with a date"
#: Steps that a table may lack the columns for, and what is then missing.
OPTIONAL_STEPS = {
    "features": {"feature_profile": "no metric, dimension or date"},
    "insight": {
        "metric_totals": _METRICS,
        **dict.fromkeys(["dimension_performers", "concentration", "segment_performance", "segment_extremes", "segment_pareto", "anomalies_iqr"], _GROUPS),
        **dict.fromkeys(["monthly_series", "overall_growth", "seasonality", "rolling_anomalies"], _MONTHS),
    },
    "testing": {"pearson": "no two numeric columns that vary together", "t_test or anova": _GROUPS},
    "dashboard": {"kpi": _METRICS, **dict.fromkeys(["top_categories", "share", "executive_summary"], _GROUPS)},
}


def _skipped(spark: SparkSession, stage: str, done: Collection[str]) -> DataFrame | None:
    """A row for each optional step of the stage that has no result, with the reason."""
    absent = {step: why for step, why in OPTIONAL_STEPS.get(stage, {}).items() if not set(step.split(" or ")) & set(done)}
    rows = [(stage, step, None, "skipped", None, why) for step, why in absent.items()]
    return spark.createDataFrame(rows, FINDINGS_SCHEMA) if rows else None


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_stage(df: DataFrame) -> dict[str, DataFrame]:
    """Summary, roles, date columns, missing profile and advice, and outlier
    counts of the raw table."""
    return {
        "source_summary": profile.source_summary(df),
        "column_roles": profile.column_roles(df),
        "date_columns": profile.detect_date_columns(df),
        "missing_profile": profile.missing_profile(df),
        "imputation_advice": profile.imputation_advice(df),
        "outliers_zscore": outliers.outlier_counts_zscore(df),
        "outliers_iqr": outliers.outlier_counts_iqr(df),
    }


def profile_stage(df: DataFrame) -> dict[str, DataFrame]:
    return {
        "numeric_profile": profile.numeric_profile(df),
        "strong_correlations": profile.strong_correlations(df),
        "normality": profile.normality_test(df),
        "categorical_profile": profile.categorical_profile(df),
    }


def feature_stage(df: DataFrame, roles: Roles) -> dict[str, DataFrame]:
    """Every row with calendar parts of the date (null without one), the log of the
    metric and the frequency of the main dimension, as far as there are such columns."""
    out = df
    if roles.date and type_class(df.schema[roles.date].dataType) is not None:
        out = features.temporal_features(out, roles.date, keep_missing=True)
    if roles.metric:
        out = features.log_transform(out, roles.metric)
    if roles.dimension:
        out = features.frequency_encode(out, roles.dimension)
    return {"features": out}


def insight_stage(df: DataFrame, roles: Roles) -> dict[str, DataFrame]:
    """Totals, performers, concentration, segment ranking and Pareto, and
    the monthly series with growth, seasonality and rolling anomalies."""
    out: dict[str, DataFrame] = {}
    metrics = segments.metric_columns(df)
    if metrics:
        out["metric_totals"] = segments.metric_totals(df, metrics)
    if roles.metric and roles.dimensions:
        out["dimension_performers"] = segments.dimension_performers(df, roles.metric, list(roles.dimensions[:2]))
    if roles.metric and roles.dimension:
        out["concentration"] = segments.concentration(df, roles.dimension, roles.metric)
        out["segment_performance"] = segments.segment_performance(df, roles.dimension, roles.metric)
        out["segment_extremes"] = segments.segment_extremes(df, roles.dimension, roles.metric)
        out["segment_pareto"] = segments.segment_pareto(df, roles.dimension, roles.metric)
        out["anomalies_iqr"] = outliers.flag_anomalies_iqr(df, roles.metric).groupBy("is_anomaly").count()
    if roles.metric and roles.date:
        out["monthly_series"] = trends.monthly_series(df, roles.date, roles.metric)
        out["overall_growth"] = trends.overall_growth(df, roles.date, roles.metric)
        out["seasonality"] = trends.seasonality(df, roles.date, roles.metric)
        out["rolling_anomalies"] = trends.rolling_anomalies(df, roles.date, roles.metric)
    return out


def testing_stage(df: DataFrame, roles: Roles) -> dict[str, DataFrame]:
    """Pearson test on the strongest numeric pair, then a t-test when the main
    dimension has two values, else a one-way ANOVA."""
    out: dict[str, DataFrame] = {}
    best = questions.ranked_relationships(df, threshold=0.0).first()
    if best is not None:
        out["pearson"] = significance.pearson_test(df, best["column_a"], best["column_b"])
    if roles.metric and roles.dimension:
        groups = df.where(q(roles.dimension).isNotNull()).select(roles.dimension).distinct().limit(3).count()
        if groups == 2:
            out["t_test"] = significance.t_test(df, roles.metric, roles.dimension)
        else:
            out["anova"] = significance.anova(df, roles.metric, roles.dimension)
    return out


def dashboard_stage(df: DataFrame, roles: Roles) -> dict[str, DataFrame]:
    """KPI, top categories, share panel, completeness panel and the
    executive summary row."""
    out: dict[str, DataFrame] = {"completeness": charts.completeness_panel(df)}
    if roles.metric:
        out["kpi"] = charts.dashboard_kpi(df, roles.metric)
    if roles.metric and roles.dimension:
        out["top_categories"] = charts.dashboard_top_categories(df, roles.dimension, roles.metric)
        out["share"] = charts.dashboard_share(df, roles.dimension)
        out["executive_summary"] = segments.executive_summary(df, roles.metric, roles.dimension)
    return out


_SUBJECTS = {
    "column_roles": "column_name",
    "date_columns": "column_name",
    "missing_profile": "column_name",
    "imputation_advice": "column_name",
    "outliers_zscore": "column_name",
    "outliers_iqr": "column_name",
    "numeric_profile": "column_name",
    "normality": "column_name",
    "categorical_profile": "column_name",
    "metric_totals": "column_name",
    "dimension_performers": "group_value",
    "segment_performance": "segment",
    "segment_extremes": "segment",
    "segment_pareto": "segment",
    "feature_profile": "column_name",
    "monthly_series": "period",
    "seasonality": "month_name",
    "rolling_anomalies": "period",
    "top_categories": "group_value",
    "share": "group_value",
    "completeness": "column_name",
}


def stage_findings(spark: SparkSession, stage: str, tables: dict[str, DataFrame]) -> DataFrame:
    """All tables of one stage as findings rows (row-level tables excluded).

    Steps that the table has no columns for are listed as skipped, with the reason.
    """
    parts = [
        findings(t, stage, name, _SUBJECTS.get(name))
        for name, t in tables.items()
        if name != "features"
    ]
    skipped = _skipped(spark, stage, tables)
    return _union(parts + ([skipped] if skipped is not None else []))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's work folder and read it back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def analyze(df: DataFrame, roles: Roles | None = None) -> dict[str, DataFrame]:
    """Run every stage. Returns the named result tables of all stages, the saved
    ``cleaned`` and ``features`` tables and ``findings``, in the order of the stages.

    The input is saved once as well, so a source that is slow to parse is read once.
    """
    spark = df.sparkSession
    df = save_table(df, "analysed")
    quality = quality_stage(df)
    cleaned = cleaned_table(df)
    roles = roles or choose_roles(cleaned)
    featured = save_table(feature_stage(cleaned, roles)["features"], "features")
    added = [c for c in numeric_columns(featured) if c not in cleaned.columns]
    stages = {
        "quality": quality,
        "profile": profile_stage(cleaned),
        "features": {"feature_profile": profile.numeric_profile(featured.select(*map(q, added)))} if added else {},
        "insight": insight_stage(cleaned, roles),
        "testing": testing_stage(cleaned, roles),
        "dashboard": dashboard_stage(cleaned, roles),
    }
    tables: dict[str, DataFrame] = {"cleaned": cleaned, "features": featured}
    for stage in stages.values():
        tables.update(stage)
    tables["findings"] = _union([stage_findings(spark, name, t) for name, t in stages.items()])
    return tables


def cleaned_table(raw: DataFrame, name: str = "cleaned") -> DataFrame:
    """``clean(raw)`` saved in the work folder and read back."""
    return save_table(clean.clean(raw), name)


def _ledger_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_table(load(spark, folder, "ledger_lines"), "cleaned-ledger")


def ledger_quality_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the quality stage on the raw ledger; the cleaned ledger is saved."""
    raw = load(spark, folder, "ledger_lines")
    cleaned_table(raw, "cleaned-ledger")
    return stage_findings(spark, "quality", quality_stage(raw))


def ledger_profile_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the profile stage (numeric and text profiles, strong
    correlations, normality) on the cleaned ledger."""
    cleaned = _ledger_cleaned(spark, folder)
    return stage_findings(spark, "profile", profile_stage(cleaned))


def ledger_feature_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ledger with the feature stage's columns: calendar parts of
    the date, log of the metric and frequency of the main dimension."""
    cleaned = _ledger_cleaned(spark, folder)
    return feature_stage(cleaned, choose_roles(cleaned))["features"]


def ledger_insight_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the insight stage on the cleaned ledger."""
    cleaned = _ledger_cleaned(spark, folder)
    return stage_findings(spark, "insight", insight_stage(cleaned, choose_roles(cleaned)))


def ledger_testing_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the significance stage on the cleaned ledger."""
    cleaned = _ledger_cleaned(spark, folder)
    return stage_findings(spark, "testing", testing_stage(cleaned, choose_roles(cleaned)))


def ledger_dashboard_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of the dashboard stage on the cleaned ledger."""
    cleaned = _ledger_cleaned(spark, folder)
    return stage_findings(spark, "dashboard", dashboard_stage(cleaned, choose_roles(cleaned)))


def analyze_csv_upload(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read an uploaded CSV file (or folder of files) and run the full
    analysis; returns its findings. Without ``multi_line`` (no quoted line
    breaks) large files are read in parallel splits."""
    return analyze(read_csv(spark, path, multi_line=multi_line))["findings"]


def analyze_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    csv_path: str,
    partition_column: str | None = None,
    properties: dict | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Fetch a whole database table in parallel slices, save it as CSV at
    ``csv_path``, and analyse the saved file as an upload; returns findings."""
    rows = read_jdbc_table(spark, url, table, partition_column, 8, properties, schema)
    write_csv(rows, csv_path)
    return analyze_csv_upload(spark, csv_path)

"""Ready-made jobs over a folder of tables: the sales ledger, company figures
and the question log.

Each job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns a DataFrame. They bind the generic operators to the columns of these
tables: revenue is ``amount``, the regions are ``region_name``, and so on.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import (
    charts,
    clean,
    comparisons,
    customers,
    experiments,
    exposure,
    features,
    iforest,
    lifetime,
    nearest,
    outliers,
    profile,
    questions,
    segments,
    series,
    significance,
    summaries,
    trends,
)
from tablescope.plans.tables import load
from tablescope.sources.sinks import read_csv_as_text, write_csv
from tablescope.workspace import work_path

LEDGER = "ledger_lines"
FIGURES = "company_figures"
QUESTIONS = "user_questions"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, LEDGER)


# Profiling


def ledger_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, type classes, missing cells, duplicates and readiness of the ledger."""
    return profile.source_summary(_ledger(spark, folder))


def ledger_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Guessed role of every ledger column."""
    return profile.column_roles(_ledger(spark, folder))


def ledger_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger text columns that hold ISO dates."""
    return profile.detect_date_columns(_ledger(spark, folder))


def ledger_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of the numeric ledger columns."""
    return profile.numeric_profile(_ledger(spark, folder))


def ledger_strong_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric ledger column pairs with abs(r) > 0.7."""
    return profile.strong_correlations(_ledger(spark, folder))


def ledger_normality(spark: SparkSession, folder: str) -> DataFrame:
    """D'Agostino-Pearson test of each numeric ledger column."""
    return profile.normality_test(_ledger(spark, folder))


def ledger_categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct count and most common value of each ledger text column."""
    return profile.categorical_profile(_ledger(spark, folder))


def ledger_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger columns with gaps, most gaps first."""
    return profile.missing_profile(_ledger(spark, folder))


def ledger_imputation_advice(spark: SparkSession, folder: str) -> DataFrame:
    """How to fill each ledger column with gaps."""
    return profile.imputation_advice(_ledger(spark, folder))


def ledger_approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles of the numeric ledger columns."""
    return profile.approx_column_quartiles(_ledger(spark, folder))


def ledger_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct counts of the ledger text columns."""
    return profile.approx_distinct_profile(_ledger(spark, folder))


# Cleaning


def ledger_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger with numeric gaps filled by exact medians."""
    return clean.impute_median(_ledger(spark, folder))


def ledger_approx_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger with numeric gaps filled by sketch medians."""
    return clean.approx_impute_median(_ledger(spark, folder))


def ledger_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger with text gaps filled by the most frequent value."""
    return clean.impute_mode(_ledger(spark, folder))


def ledger_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger without whole-row repeats."""
    return clean.drop_duplicate_rows(_ledger(spark, folder))


def ledger_drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with both a region and an amount."""
    return clean.drop_incomplete(_ledger(spark, folder), ["region_name", "amount"])


def ledger_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the ledger, save it as Parquet for the later stages and as CSV
    for download; returns the saved table."""
    cleaned = clean.clean(_ledger(spark, folder))
    saved = work_path(spark, "cleaned-ledger")
    cleaned.write.mode("overwrite").parquet(saved)
    write_csv(spark.read.parquet(saved), work_path(spark, "cleaned-ledger-csv"))
    return spark.read.parquet(saved)


def figures_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the company figures (median and mode fill, then drop repeats),
    save as Parquet and CSV; returns the saved table."""
    cleaned = clean.clean(load(spark, folder, FIGURES))
    saved = work_path(spark, "cleaned-figures")
    cleaned.write.mode("overwrite").parquet(saved)
    write_csv(spark.read.parquet(saved), work_path(spark, "cleaned-figures-csv"))
    return spark.read.parquet(saved)


def figures_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the company figures as CSV (header, no index, overwrite) and
    read the export back with every column as text."""
    figures = load(spark, folder, FIGURES)
    target = work_path(spark, "figures-csv")
    write_csv(figures, target)
    return read_csv_as_text(spark, target, figures.columns)


def figures_feature_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Log of revenue, then frequency encoding of tickers and of people;
    the enriched table is also written as CSV."""
    figures = load(spark, folder, FIGURES)
    enriched = features.frequency_encode(
        features.frequency_encode(features.log_transform(figures, "revenue"), "tickers"), "people"
    )
    saved = work_path(spark, "figures-features")
    enriched.write.mode("overwrite").parquet(saved)
    write_csv(spark.read.parquet(saved), work_path(spark, "figures-features-csv"))
    return spark.read.parquet(saved)


# Outliers


def ledger_outliers_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric ledger column: values beyond 3 population std."""
    return outliers.outlier_counts_zscore(_ledger(spark, folder))


def ledger_outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric ledger column: values outside the 1.5-IQR fences."""
    return outliers.outlier_counts_iqr(_ledger(spark, folder))


def ledger_approx_outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric ledger column: IQR outliers with sketch quartiles."""
    return outliers.approx_outlier_counts_iqr(_ledger(spark, folder))


def ledger_outliers_iforest(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric ledger column: isolation-forest outliers at 10% contamination."""
    return iforest.outlier_counts_iforest(_ledger(spark, folder))


def ledger_flag_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows flagged when amount is outside the IQR fences."""
    return outliers.flag_anomalies_iqr(_ledger(spark, folder), "amount")


def ledger_approx_flag_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows flagged against fences from sketch quartiles of amount."""
    return outliers.approx_flag_anomalies_iqr(_ledger(spark, folder), "amount")


def ledger_flag_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows flagged when amount is beyond 3 sample std."""
    return outliers.flag_anomalies_zscore(_ledger(spark, folder), "amount")


def ledger_flag_iforest(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows flagged by an isolation forest on amount."""
    return iforest.flag_anomalies_iforest(_ledger(spark, folder), "amount")


def ledger_iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Fences and outlier share of amount, cost and profit."""
    return outliers.iqr_bounds_summary(_ledger(spark, folder), ["amount", "cost", "profit"])


# Business aggregations


def ledger_metric_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and mean of every metric column of the ledger."""
    return segments.metric_totals(_ledger(spark, folder))


def ledger_dimension_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region and per product line, ranked, with top and bottom three."""
    return segments.dimension_performers(_ledger(spark, folder), "amount", ["region_name", "product_line"])


def ledger_metric_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Regions and product lines ranked by every money column, with the top and bottom three."""
    return segments.performers_by_metric(_ledger(spark, folder), dimensions=["region_name", "product_line"])


def ledger_region_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of revenue held by the top fifth of regions."""
    return segments.concentration(_ledger(spark, folder), "region_name", "amount")


def ledger_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product line, ranked."""
    return segments.segment_performance(_ledger(spark, folder), "product_line", "amount")


def ledger_rep_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Top five and bottom five sales reps by revenue."""
    return segments.segment_extremes(_ledger(spark, folder), "sales_rep", "amount")


def ledger_region_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Regions making up 80% of revenue."""
    return segments.segment_pareto(_ledger(spark, folder), "region_name", "amount")


def ledger_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and std of revenue per channel, best and worst."""
    return segments.segment_stats(_ledger(spark, folder), "channel", "amount")


def ledger_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row executive summary of the ledger."""
    return segments.executive_summary(_ledger(spark, folder), "amount", "region_name")


def ledger_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and invoices per region, product line, channel and month, with all subtotals."""
    dimensions = ["region_name", "product_line", "channel"]
    return comparisons.drilldown(_ledger(spark, folder), "line_id", dimensions, "order_date", "amount", "invoice_no")


def ledger_region_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly revenue per region against the year before and against the other regions."""
    return comparisons.yearly_growth(_ledger(spark, folder), "line_id", "region_name", "order_date", "amount")


def ledger_multicollinearity(spark: SparkSession, folder: str) -> DataFrame:
    """How far the ledger's measures determine each other."""
    return comparisons.multicollinearity(_ledger(spark, folder), ["quantity", "unit_price", "discount", "amount", "cost", "profit"])


# Customers


def ledger_customer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and money spent of every customer, with scores and rank."""
    return customers.customer_values(_ledger(spark, folder), "line_id", "customer_name", "order_date", "amount", "invoice_no")


def ledger_lifetime_values(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every customer still buys, and what they will spend in the next year."""
    return lifetime.lifetime_values(_ledger(spark, folder), "line_id", "customer_name", "order_date", "amount")


def ledger_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many first buyers of a product line buy it again in later months."""
    return customers.cohort_retention(_ledger(spark, folder), "customer_name", "product_line", "order_date")


def ledger_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger line with what was known of its customer by then."""
    return customers.purchase_history(_ledger(spark, folder), "line_id", "customer_name", "order_date", "amount", "cost")


# Monthly series


def ledger_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month of order date."""
    return trends.monthly_series(_ledger(spark, folder), "order_date", "amount").select("period", "total").orderBy("period")


def ledger_overall_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue growth from the first to the last month."""
    return trends.overall_growth(_ledger(spark, folder), "order_date", "amount")


def ledger_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly revenue per month of year."""
    return trends.seasonality(_ledger(spark, folder), "order_date", "amount")


def ledger_rolling_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose revenue departs from the trailing three-month mean."""
    return trends.rolling_anomalies(_ledger(spark, folder), "order_date", "amount")


def ledger_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend slope of mean amount, cost and profit."""
    return trends.trend_slope(_ledger(spark, folder), "order_date", ["amount", "cost", "profit"])


# Hypothesis tests


def ledger_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson test of amount against cost."""
    return significance.pearson_test(_ledger(spark, folder), "amount", "cost")


def ledger_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman test of quantity against amount."""
    return significance.spearman_test(_ledger(spark, folder), "quantity", "amount")


def ledger_channel_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """t-test of amount between the two channels."""
    return significance.t_test(_ledger(spark, folder), "amount", "channel")


def ledger_region_channel_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence of region and channel."""
    return significance.chi_square_test(_ledger(spark, folder), "region_name", "channel")


def ledger_region_anova(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of amount across regions."""
    return significance.anova(_ledger(spark, folder), "amount", "region_name")


def ledger_channel_mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney U of amount between the two channels."""
    return significance.mann_whitney_test(_ledger(spark, folder), "amount", "channel")


def ledger_amount_cost_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Kolmogorov-Smirnov comparison of amount and cost."""
    return significance.ks_test(_ledger(spark, folder), "amount", "cost")


# Features


def ledger_temporal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar features of the order date."""
    return features.temporal_features(_ledger(spark, folder), "order_date")


def ledger_log_amount(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + amount) per ledger row."""
    return features.log_transform(_ledger(spark, folder), "amount")


def ledger_standardize_price(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised unit price per ledger row."""
    return features.standardize(_ledger(spark, folder), "unit_price")


def ledger_normalize_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaled quantity per ledger row."""
    return features.normalize(_ledger(spark, folder), "quantity")


def ledger_bin_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Discount in five equal-width bins."""
    return features.bin_equal_width(_ledger(spark, folder), "discount", 5)


def ledger_one_hot_region(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 column per region value."""
    return features.one_hot_encode(_ledger(spark, folder), "region_name")


def ledger_label_product(spark: SparkSession, folder: str) -> DataFrame:
    """Integer code of the product line."""
    return features.label_encode(_ledger(spark, folder), "product_line")


def ledger_frequency_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows carrying each row's customer name."""
    return features.frequency_encode(_ledger(spark, folder), "customer_name")


# Questions


def ledger_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Top five customers by revenue with their joint share."""
    return questions.top_customers(_ledger(spark, folder), 5, "customer_name", "amount")


def ledger_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten product lines with the largest revenue."""
    return questions.top_n(_ledger(spark, folder), 10, "product_line", "amount")


def ledger_bottom_reps(spark: SparkSession, folder: str) -> DataFrame:
    """Five sales reps with the smallest profit."""
    return questions.bottom_n(_ledger(spark, folder), 5, "sales_rep", "profit")


def ledger_trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    """How revenue is trending, in four bands."""
    return questions.trend_direction(_ledger(spark, folder), "order_date", "amount")


def ledger_compare_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per channel with a t-test p when there are two."""
    return questions.compare_groups(_ledger(spark, folder), "channel", "amount")


def ledger_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric pairs with abs(r) > 0.3, strongest first."""
    return questions.ranked_relationships(_ledger(spark, folder))


def ledger_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, revenue total and missing cells of the ledger."""
    return questions.dataset_overview(_ledger(spark, folder))


def question_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis picked for every logged question."""
    return questions.route_questions(load(spark, folder, QUESTIONS))


def answer_question_log(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged question from the ledger in one run."""
    return questions.answer_questions(
        load(spark, folder, QUESTIONS), _ledger(spark, folder), "customer_name", "product_line", "channel", "order_date", "amount"
    )


def answer_latest_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the most recently logged question about the ledger: the route
    the keyword rules pick and the rows of that analysis as JSON text."""
    asked = load(spark, folder, QUESTIONS)
    latest = asked.orderBy(F.desc("asked_at"), F.desc("question_id")).select("question_id", "question").first()
    text = latest["question"] if latest else ""
    route, result = questions.answer_question(_ledger(spark, folder), text)
    return result.select(
        F.lit(latest["question_id"] if latest else None).cast("long").alias("question_id"),
        F.lit(route).alias("route"),
        F.to_json(F.struct(*[F.col("`" + c + "`") for c in result.columns])).alias("answer"),
    )


# Neighbours in time


def ledger_match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase that each returned line goes back to."""
    return nearest.match_returns(_ledger(spark, folder), "line_id", "customer_name", "product_line", "order_date", "amount", "is_return")


def ledger_invoice_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer still owed when an invoice was placed."""
    return exposure.invoice_exposure(_ledger(spark, folder), "line_id", "customer_name", "invoice_no", "order_date", "due_date", "amount")


def ledger_fill_from_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Missing dates, regions and sales reps, filled from the nearest lines."""
    return nearest.fill_from_neighbours(_ledger(spark, folder), "line_id", "loaded_at", ["order_date"], "customer_name", ["region_name", "sales_rep"])


# Stored summaries, many series, experiments


def ledger_period_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly summaries per region, and answer all periods from them."""
    path = work_path(spark, "monthly-summaries") + "/months"
    summaries.add_summaries(summaries.monthly_summaries(_ledger(spark, folder), "line_id", "region_name", "customer_name", "order_date", "amount"), path)
    return summaries.answer_periods(spark, path, "region_name")


def ledger_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot slots and target means of every ledger line. The slot table is saved beside them."""
    lines = _ledger(spark, folder).dropDuplicates(["line_id"])
    columns = ["customer_name", "sales_rep", "product_line", "region_name", "channel"]
    means = {"customer_name": "customer_mean", "sales_rep": "rep_mean", "product_line": "product_mean"}
    path = work_path(spark, "feature-slots") + "/slots"
    features.value_slots(lines, "line_id", columns, "amount").write.parquet(path)
    return features.encode_for_training(lines, spark.read.parquet(path), "line_id", columns, means, "amount")


_SEGMENTS = ["region_name", "product_line"]


def ledger_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which revenue per region and product line moved to a new level."""
    return series.change_points(series.monthly_series(_ledger(spark, folder), "line_id", _SEGMENTS, "order_date", "amount"), _SEGMENTS)


def ledger_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each product line in the next twelve months."""
    return series.forecast_year(series.monthly_series(_ledger(spark, folder), "line_id", ["product_line"], "order_date", "amount"), ["product_line"])


def ledger_leading_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Which regions and product lines move before others."""
    monthly = series.monthly_series(_ledger(spark, folder), "line_id", _SEGMENTS, "order_date", "amount")
    return series.leading_series(monthly, _SEGMENTS, ["leader_region", "leader_product", "follower_region", "follower_product"])


def ledger_channel_test(spark: SparkSession, folder: str) -> DataFrame:
    """Online against Store, with intervals over customers."""
    return experiments.compare_groups_by_customer(
        _ledger(spark, folder), "line_id", "customer_name", "channel", ("Online", "Store"), "amount", "profit", "is_return"
    )


# Chart data


def ledger_bar_region_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region split by channel."""
    return charts.bar_data(_ledger(spark, folder), "region_name", "amount", "channel")


def ledger_line_monthly_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per channel."""
    return charts.line_data(_ledger(spark, folder), "order_date", "amount", "channel")


def ledger_scatter_quantity_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity against amount per row, coloured by region."""
    return charts.scatter_data(_ledger(spark, folder), "quantity", "amount", "region_name")


def ledger_pie_products(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share per product line."""
    return charts.pie_data(_ledger(spark, folder), "product_line", "amount")


def ledger_histogram_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Amount histogram in 20 bins per channel."""
    return charts.histogram_data(_ledger(spark, folder), "amount", "channel", 20)


def ledger_box_region_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Box plot figures of amount per region."""
    return charts.box_data(_ledger(spark, folder), "region_name", "amount")


def ledger_approx_box_region_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Box plot figures of amount per region from sketch quartiles."""
    return charts.box_data(_ledger(spark, folder), "region_name", "amount", approx=True)


def ledger_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPI of amount."""
    return charts.dashboard_kpi(_ledger(spark, folder), "amount")


def ledger_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Ten product lines with the largest revenue, for the dashboard."""
    return charts.dashboard_top_categories(_ledger(spark, folder), "product_line", "amount", 10)


def ledger_rep_share(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent sales reps and their shares."""
    return charts.dashboard_share(_ledger(spark, folder), "sales_rep", 5)


def ledger_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness panel of the first five ledger columns."""
    return charts.completeness_panel(_ledger(spark, folder), 5)


def expected_sql(name: str) -> str:
    """The SQL text that states what the job ``name`` returns, over the tables
    as views under their own names (kept in ``sql/<name>.sql``)."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()

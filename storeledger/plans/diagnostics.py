"""Data-quality reports around the import and the join.

They explain where the median's inputs come from and what the import drops or
counts twice: file status, quarantined lines, repeated lines, quoted tabs,
key spellings that collapse into one key, sales without a portfolio row,
portfolio rows without sales, duplicate portfolio keys, branch labels that
split a group, and how far the float32 arithmetic drifts from exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.amounts import amount_text, exact_amount, float32_amount
from storeledger.functions.cleaning import clean_key, strip_quotes
from storeledger.functions.fields import MIN_FIELDS, field, split_tabs
from storeledger.operators.headers import drop_header_lines, flag_header_lines
from storeledger.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from storeledger.operators.validation import file_status, parse_lines, positional_fields, status_label
from storeledger.plans.sales import KEY, SALES_COLUMNS, of_passing_files
from storeledger.plans.sales import passing_body as sp_passing_body
from storeledger.sources.outputs import write_new


def extract_file_validation(
    lines: DataFrame, files: DataFrame, mode: str = "exact", heads: DataFrame | None = None
) -> DataFrame:
    """One status row per landed file: line counts, header copies, malformed lines."""
    status = file_status(flag_header_lines(lines, heads=heads), mode)
    joined = files.select("extract_file").join(status, "extract_file", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("line_count", "header_lines", "malformed_lines")}
    return joined.select(
        "extract_file",
        counts["line_count"].alias("line_count"),
        counts["header_lines"].alias("header_lines"),
        counts["malformed_lines"].alias("malformed_lines"),
        F.col("first_malformed_line_no").cast("long").alias("first_malformed_line_no"),
        status_label(F.col("line_count"), counts["malformed_lines"]).alias("status"),
    )


def malformed_extract_lines(lines: DataFrame, mode: str = "exact") -> DataFrame:
    """Quarantine: every malformed non-header line with its reason."""
    body = parse_lines(drop_header_lines(lines), mode)
    return body.where(F.col("reason").isNotNull()).select("extract_file", "line_no", "line", "reason")


def write_quarantine(malformed: DataFrame, path: str) -> None:
    """Write quarantined lines apart from the sales table, sorted by file and line.

    One dataset, not a folder per file: Parquet statistics on the file name
    let readers of one file skip the rest.
    """
    write_new(malformed.sortWithinPartitions("extract_file", "line_no"), path)


def positional_field_rows(lines: DataFrame) -> DataFrame:
    """Raw customer, store and amount fields of every non-header line."""
    return positional_fields(drop_header_lines(lines)).select(
        "extract_file", "line_no", "field_count", "customer_field", "store_field", "amount_field"
    )


def stripped_fields(lines: DataFrame) -> DataFrame:
    """The three raw fields with every double quote removed."""
    fields = positional_field_rows(lines)
    return fields.select(
        "extract_file",
        "line_no",
        strip_quotes("customer_field").alias("customer_field"),
        strip_quotes("store_field").alias("store_field"),
        strip_quotes("amount_field").alias("amount_field"),
    )


def normalized_keys(lines: DataFrame) -> DataFrame:
    """Cleaned store and customer numbers of every non-header line."""
    fields = positional_field_rows(lines)
    return fields.select(
        "extract_file",
        "line_no",
        clean_key("store_field").alias("store_number"),
        clean_key("customer_field").alias("customer_number"),
    )


def _amount_lines(lines: DataFrame) -> DataFrame:
    """Lines with 14 or more fields: amount text with quotes removed, and trimmed."""
    fields = positional_field_rows(lines).where(F.col("field_count") >= MIN_FIELDS)
    texts = fields.select("extract_file", "line_no", strip_quotes("amount_field").alias("amount_text"))
    return texts.withColumn("_t", amount_text(F.col("amount_text")))


def parsed_amounts(lines: DataFrame, mode: str = "exact") -> DataFrame:
    """Amount text (quotes removed) and its reading in ``mode``, per line."""
    reader = exact_amount if mode == "exact" else float32_amount
    return _amount_lines(lines).withColumn("amount", reader(F.col("_t"))).drop("_t")


def exact_difference(float32_value: F.Column, exact_value: F.Column) -> F.Column:
    """``float32_value - exact_value`` at 18 places, without rounding.

    Subtracting a 2-place decimal from a DECIMAL(38,18) directly would need
    39 digits, and Spark would drop the 18th place to fit 38. Both sides are
    first narrowed to 19 integer digits (a cast that fails loudly, never
    silently, on larger values), so the difference fits DECIMAL(38,18).
    """
    return (float32_value.cast("decimal(37,18)") - exact_value.cast("decimal(21,2)")).cast("decimal(38,18)")


def float32_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose exact and float32 readings are both valid and differ.

    Both readings are produced by a generator, so the filter on them stays
    above it instead of being pushed into the scan with both parsers copied
    into it: each line is parsed once.
    """
    readings = F.struct(
        exact_amount(F.col("_t")).alias("exact_amount"),
        float32_amount(F.col("_t")).alias("float32_amount"),
    )
    both = _amount_lines(lines).select("extract_file", "line_no", F.inline(F.array(readings)))
    return both.where(
        F.col("exact_amount").isNotNull()
        & F.col("float32_amount").isNotNull()
        & (F.col("exact_amount") != F.col("float32_amount"))
    ).withColumn("diff", exact_difference(F.col("float32_amount"), F.col("exact_amount")))


def duplicate_extract_lines(lines: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Non-header lines whose exact text occurs two or more times in their file.

    Two steps keep the long line text out of the big shuffle: lines are first
    counted per (file, 64-bit hash of the text), which shuffles only the hash;
    only lines whose hash repeats are then grouped by their exact text.
    """
    body = drop_header_lines(lines).withColumn("_h", F.xxhash64("line"))
    repeated = (
        body.groupBy("extract_file", "_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).drop("_c")
    )
    candidates = body.join(broadcast_if_small(repeated, max_broadcast_bytes), ["extract_file", "_h"], "left_semi")
    return (
        candidates.groupBy("extract_file", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


def key_normalization_collisions(lines: DataFrame) -> DataFrame:
    """Clean store or customer keys reached from two or more raw spellings."""
    # Fields 0 to 2 and the unsplit rest: enough to tell "at least 3 fields".
    parts = split_tabs(F.col("line"), 4)
    body = drop_header_lines(lines).select(parts.alias("_p")).where(F.size("_p") >= 3)
    keyed = body.select(
        F.explode(
            F.array(
                F.struct(F.lit("store").alias("key_kind"), field(F.col("_p"), 2).alias("raw")),
                F.struct(F.lit("customer").alias("key_kind"), field(F.col("_p"), 1).alias("raw")),
            )
        ).alias("k")
    ).select("k.key_kind", "k.raw")
    keyed = keyed.withColumn("clean_key", clean_key("raw"))
    # Count lines per spelling first (partial aggregation absorbs hot keys),
    # then spellings and lines per clean key.
    per_spelling = keyed.groupBy("key_kind", "clean_key", "raw").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        per_spelling.groupBy("key_kind", "clean_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_lines").alias("line_count"))
        .where(F.col("spellings") >= 2)
        .select("key_kind", "clean_key", "spellings", F.col("line_count").cast("long"))
    )


def quoted_tab_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with a tab-separated field holding an odd number of quotes."""
    parts = split_tabs(F.col("line"))
    odd = F.transform(parts, lambda x: (F.length(x) - F.length(F.replace(x, F.lit('"'), F.lit("")))) % 2 == 1)
    body = drop_header_lines(lines).select(
        "extract_file",
        "line_no",
        F.size(parts).alias("field_count"),
        (F.array_position(odd, True) - 1).cast("int").alias("first_odd_field"),
    )
    return body.where(F.col("first_odd_field") >= 0)


def unmatched_sales_keys(
    per_customer: DataFrame, mapping: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Per file, cleaned customer keys with no portfolio row, with lines and amount.

    ``per_customer`` holds ``extract_file, store_number, customer_number,
    amount, sale_lines`` (``sales.customer_sums``), so only one row per key
    and file meets the join.
    """
    keys = mapping.select(*KEY).where(F.col("store_number").isNotNull() & F.col("customer_number").isNotNull()).distinct()
    unmatched = per_customer.join(broadcast_if_small(keys, max_broadcast_bytes), KEY, "left_anti")
    return unmatched.select(
        "extract_file",
        *KEY,
        F.col("sale_lines").cast("long").alias("sale_lines"),
        F.col("amount").cast("decimal(28,2)").alias("amount_total"),
    )


def idle_portfolio_customers(per_customer: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Distinct portfolio rows whose key no sale of a passing file carries."""
    grouped = portfolio.groupBy("store_number", "customer_number", F.col("metro_branch").alias("branch")).agg(
        F.count(F.lit(1)).alias("portfolio_rows")
    )
    sold = per_customer.select(*KEY).distinct()
    return grouped.join(sold, KEY, "left_anti")


def portfolio_duplicate_keys(portfolio: DataFrame) -> DataFrame:
    """Non-null customer keys held by two or more portfolio rows."""
    keyed = portfolio.where(F.col("store_number").isNotNull() & F.col("customer_number").isNotNull())
    return (
        keyed.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("metro_branch").alias("branch_count"),
            F.max(F.col("metro_branch").isNull()).alias("has_null_branch"),
        )
        .where(F.col("row_count") >= 2)
    )


def fold_label(label: str) -> F.Column:
    """Branch label without outer white space, upper-cased (full Unicode mapping)."""
    return F.upper(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def branch_label_variants(portfolio: DataFrame) -> DataFrame:
    """Labels of one store that differ only in case or outer spaces."""
    labelled = portfolio.where(F.col("store_number").isNotNull() & F.col("metro_branch").isNotNull())
    per_label = labelled.groupBy("store_number", "metro_branch").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_label.groupBy("store_number", fold_label("metro_branch").alias("folded_branch"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("portfolio_rows"))
        .where(F.col("variants") >= 2)
    )


def float32_drift_from_lines(
    lines: DataFrame, mapping: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Per file and store-branch, the float32 total minus the exact total, in one scan of the lines.

    A (file, store, branch) appears in both totals only when its file passes
    in both amount modes, so both readings are taken from the same parsed
    lines, files failing either mode are dropped, and the mapping is joined
    once.
    """
    body = parse_lines(drop_header_lines(lines), "exact").withColumn(
        "float32_amount", float32_amount(F.col("amount_text"))
    )
    bad = F.col("reason").isNotNull() | F.col("float32_amount").isNull()
    per_customer = body.groupBy("extract_file", *KEY).agg(
        F.sum("amount").alias("exact_sum"),
        F.sum("float32_amount").alias("float32_sum"),
        F.count_if(bad).alias("_bad"),
    )
    joined = of_passing_files(per_customer).join(broadcast_if_small(mapping, max_broadcast_bytes), KEY, "inner")
    totals = joined.groupBy("extract_file", "store_number", "branch").agg(
        F.sum("exact_sum").cast("decimal(28,2)").alias("exact_total"),
        F.sum("float32_sum").cast("decimal(38,18)").alias("float32_total"),
    )
    return totals.withColumn("drift", exact_difference(F.col("float32_total"), F.col("exact_total")))


# 0-based field of the booking date, written yyyymmdd.
BOOKING_DATE_FIELD = 3


def late_booking_lines(
    lines: DataFrame, files: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Sales of passing files booked before their file's period start.

    A month-to-date snapshot also carries late corrections to earlier
    periods; this lists them with the booking date, the period start and the
    number of days between. Lines whose booking date does not parse are not
    listed.
    """
    body = sp_passing_body(lines).withColumn(
        "booking_date",
        F.try_to_timestamp(field(split_tabs(F.col("line"), 15), BOOKING_DATE_FIELD), F.lit("yyyyMMdd")).cast("date"),
    )
    sales = body.select(*SALES_COLUMNS, "booking_date")
    periods = broadcast_if_small(files.select("extract_file", "period_start"), max_broadcast_bytes)
    late = sales.join(periods, "extract_file").where(F.col("booking_date") < F.col("period_start"))
    return late.select(
        "extract_file",
        "line_no",
        "booking_date",
        "period_start",
        F.datediff("period_start", "booking_date").alias("days_before"),
        "amount",
    )


# Size of the quantile summary: a rank error of about 0.4 %.
MEDIAN_SUMMARY_SIZE = 800


def approx_median_sale_amount(sales: DataFrame, summary_size: int = MEDIAN_SUMMARY_SIZE) -> DataFrame:
    """Approximate median amount of all sales, with the exact sale count.

    A quantile sketch over whole cents merges fixed-size summaries from every
    task, so no sort or shuffle of the sales happens, and its answer is one of
    the amounts, exact to the cent at any size.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    summary = sales.agg(F.kll_sketch_agg_bigint(cents, F.lit(summary_size)).alias("summary"), F.count(F.lit(1)).alias("sales"))
    middle = F.when(F.col("sales") > 0, F.kll_sketch_get_quantile_bigint("summary", F.lit(0.5)))
    return summary.select((middle.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("median_amount"), "sales")

"""Look up product VAT rates and compute net and gross amounts for order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from orderloom.functions.numbers import gross_rounded_up, parse_number
from orderloom.functions.text import is_not_blank
from orderloom.operators.joins import join_lookup
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table


def deduplicate_vat_rates(vat_rates: DataFrame) -> DataFrame:
    """Return one row per SKU, taking the rate from its first listing as a spreadsheet lookup would."""
    rate = col("vat_pct")
    listing_count = count("*")
    is_partially_null = count(rate).between(1, listing_count - 1)
    return (
        vat_rates.filter(is_not_blank("sku"))
        .groupBy("sku")
        .agg(
            F.min("row_no").alias("row_no"),
            min_by(rate, "row_no").alias("vat_pct"),
            listing_count.alias("listings"),
            (is_partially_null | ~F.min(rate).eqNullSafe(F.max(rate))).alias(
                "conflicting"
            ),
        )
    )


def with_vat_rate(lines: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Add `vat_pct`, which is null for a SKU that is not listed or has no rate."""
    rates = deduplicate_vat_rates(vat_rates).select("sku", "vat_pct")
    return join_lookup(
        lines,
        rates,
        ["sku"],
        spread_by="line_id",
        no_larger_than=vat_rates.select(rates.columns),
    )


def with_net(lines: DataFrame) -> DataFrame:
    """Parse `quantity` and `unit_price` from strings and add their exact product as `net`."""
    parsed_columns = {
        "quantity": parse_number("quantity"),
        "unit_price": parse_number("unit_net_price"),
    }
    return lines.withColumns(parsed_columns).withColumn(
        "net", col("quantity") * col("unit_price")
    )


def with_prices(lines: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Add `net`, `vat_pct` and `gross` as decimals. An unparseable or missing operand yields null."""
    priced_lines = with_net(with_vat_rate(lines, vat_rates))
    return priced_lines.withColumn(
        "gross", gross_rounded_up(col("net"), col("vat_pct"))
    )


def vat_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the VAT dimension table with one rate per SKU, flagging SKUs with conflicting rates."""
    return save_table(
        deduplicate_vat_rates(read_table(spark, data_dir, "vat_rates")),
        out_dir,
        "vat_dimension",
    )

"""Read and write order details as JSON Lines."""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, pandas_udf, struct, substr, to_json
from pyspark.sql.types import StringType

from orderloom.sinks.tables import SHOP_FOLDER, rebalance_by_shop

_STRING_OR_BREAK = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\r\n]+')


def _normalise_token(match: re.Match) -> str:
    token = match[0]
    if not token.startswith('"'):
        return " "
    return (
        json.dumps(json.loads(token), ensure_ascii=False) if "\\u" in token else token
    )


def one_line(body: str) -> str:
    """Collapse JSON to one line and unescape non-ASCII characters in strings. Number formatting is preserved."""
    return (
        _STRING_OR_BREAK.sub(_normalise_token, body)
        .encode(errors="backslashreplace")
        .decode()
    )


@pandas_udf(StringType())
def _to_single_line(bodies: pd.Series) -> pd.Series:
    return bodies.map(one_line)


def write_detail_lines(details: DataFrame, path: str) -> None:
    """Overwrite `path`, partitioned by shop. Each line has a valid JSON `body` and its shop, order and fetch IDs."""
    metadata_json = to_json(struct("shop", "order_ref", "fetch_id"))
    line = concat(
        lit('{"body":'),
        _to_single_line("body"),
        lit(","),
        substr(metadata_json, lit(2)),
    )
    lines = rebalance_by_shop(details).select(SHOP_FOLDER, line)
    lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(SHOP_FOLDER).text(path)


def read_detail_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_detail_lines`. Declaring `body` as a string preserves its raw JSON text."""
    reader = spark.read.schema(
        "shop string, order_ref string, fetch_id bigint, body string"
    )
    return reader.json(path, mode="FAILFAST", recursiveFileLookup=True)

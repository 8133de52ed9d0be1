"""Ingest pages and order details from recorded feed responses and report the outcome of each fetch run."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    row_number,
    struct,
    substring_index,
    when,
)

from orderloom.operators.increments import find_new_documents
from orderloom.operators.joins import join_lookup, apply_bloom_filter
from orderloom.operators.parsing import explode_parsed
from orderloom.operators.versions import earliest_per_key
from orderloom.plans.intake.landing import write_landing_table, filter_not_landed
from orderloom.plans.json_orders.orders import parse_stubs
from orderloom.sinks.partitioned import Table
from orderloom.sources.json_feed import read_details
from orderloom.sources.live_feeds import (
    MAX_ATTEMPTS,
    RETRYABLE_STATUS_CODES,
    UNAUTHORISED,
    count_entries,
    extract_token,
)
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

_REQUEST_KEYS = ["run_id", "request"]


def _count_response_entries(answer: dict) -> list[tuple[int | None]]:
    """Count the orders listed in a response. The count is None if the response is invalid."""
    if answer["status"] != 200:
        return [(None,)]
    if answer["request"] == "login":
        return [(0 if extract_token(answer["feed"], answer["body"]) else None,)]
    return [(count_entries(answer["feed"], answer["body"]),)]


def select_valid_responses(
    runs: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the first valid response to each request in `runs`.

    Responses after a non-retryable error or beyond `max_attempts` are ignored.
    """
    attempt_no = row_number().over(
        Window.partitionBy(_REQUEST_KEYS).orderBy("response_id")
    )
    attempts = (
        apply_bloom_filter(responses, runs.select("run_id"))
        .withColumn("attempt", attempt_no)
        .filter(col("attempt") <= max_attempts)
    )
    run_responses = join_lookup(
        attempts, runs, ["run_id"], "inner", spread_by="response_id"
    )
    response_struct = struct("feed", "request", "status", "body")
    parsed_responses = explode_parsed(
        run_responses.withColumn("answer", response_struct),
        "answer",
        _count_response_entries,
        "entries int",
    )
    is_valid = isnotnull("entries")
    is_permanent_error = ~col("status").isin(200, UNAUTHORISED, *RETRYABLE_STATUS_CODES)
    valid_responses = earliest_per_key(
        parsed_responses.filter(is_valid | is_permanent_error),
        _REQUEST_KEYS,
        ["attempt"],
    ).filter(is_valid)
    return materialise(valid_responses.withColumnRenamed("answered_at", "fetched_at"))


def _select_contiguous_pages(responses: DataFrame) -> DataFrame:
    """Return the contiguous pages after a successful login, up to and including the first page that is not full."""
    page_no = regexp_extract("request", r"\Apage/(0|[1-9][0-9]{0,8})\z", 1).try_cast(
        "int"
    )
    steps = responses.withColumn(
        "page_no", when(col("request") == "login", -1).otherwise(page_no)
    )
    steps = steps.filter(isnotnull("page_no")).withColumn(
        "is_last", expr("page_no >= 0 AND entries < page_size")
    )
    # Pagination stops before the first step (login or page) that is missing or follows a final page.
    next_steps = steps.select(
        "run_id", (col("page_no") + 1).alias("page_no"), "is_last"
    )
    expected_steps = next_steps.drop("is_last").union(
        steps.select("run_id", lit(-1)).distinct()
    )
    cutoff_candidates = expected_steps.join(steps, ["run_id", "page_no"], "anti").union(
        next_steps.filter("is_last").drop("is_last")
    )
    cutoffs = materialise(
        cutoff_candidates.groupBy("run_id").agg(F.min("page_no").alias("stop"))
    )
    return join_lookup(steps, cutoffs, ["run_id"], "inner", spread_by="page_no").filter(
        "page_no BETWEEN 0 AND stop - 1"
    )


def _join_linked_responses(
    links: DataFrame, resource_type: str, key: Column, responses: DataFrame
) -> DataFrame:
    """Left join each run's distinct, non-empty `key` values in `links` to their valid responses."""
    resource_keys = (
        links.select("run_id", key.alias("key")).filter(col("key") != "").distinct()
    )
    return materialise(
        resource_keys.withColumn(
            "request", concat(lit(f"{resource_type}/"), "key")
        ).join(responses, _REQUEST_KEYS, "left")
    )


def land_responses(runs: DataFrame, responses: DataFrame, data_dir: str) -> DataFrame:
    """Ingest the responses of `runs` into `data_dir`, reusing their response IDs, and return a report per run."""
    valid_responses = select_valid_responses(runs, responses)
    pages = _select_contiguous_pages(valid_responses).withColumns(
        {"page_id": col("response_id"), "request_id": col("run_id")}
    )
    json_pages = pages.filter(col("feed") == "json")
    details = _join_linked_responses(
        parse_stubs(json_pages, keep=["run_id"]),
        "orders",
        col("order_ref"),
        valid_responses,
    )
    group_links = read_details(details.select("run_id", "body"), [])
    groups = _join_linked_responses(
        group_links,
        "customerGroups",
        substring_index("group_link", "/", -1),
        valid_responses,
    )

    has_response = isnotnull("response_id")
    unique_groups = earliest_per_key(
        groups.filter(has_response).select("key", "response_id", "body"),
        ["key"],
        ["response_id"],
    )
    rows_by_table = {
        ("xml_pages", "page_id"): pages.filter(col("feed") == "xml"),
        ("json_pages", "page_id"): json_pages,
        ("json_orders", "fetch_id"): details.filter(has_response).selectExpr(
            "*", "response_id fetch_id", "key order_ref"
        ),
        ("customer_groups", "group_id"): unique_groups.selectExpr(
            "key group_id", "get_json_object(body, '$.name') group_name"
        ),
    }
    for (table_name, id_column), rows in rows_by_table.items():
        write_landing_table(
            filter_not_landed(rows, data_dir, table_name, [id_column]),
            data_dir,
            table_name,
        )

    def count_outcomes(requests: DataFrame, metric_name: str) -> DataFrame:
        counts = count_if(has_response).alias(metric_name), count_if(
            ~has_response
        ).alias(f"failed_{metric_name}")
        return requests.groupBy("run_id").agg(*counts)

    logins = valid_responses.filter(col("request") == "login").select(
        "run_id", lit(True).alias("logged_in")
    )
    page_metrics = pages.groupBy("run_id").agg(
        count("*").alias("pages"),
        F.sum("entries").alias("listed"),
        bool_or("is_last").alias("finished"),
    )
    report = runs
    for run_metrics in (
        logins,
        page_metrics,
        count_outcomes(details, "details"),
        count_outcomes(groups, "groups"),
    ):
        report = report.join(run_metrics, "run_id", "left")
    outcome = (
        when(~col("logged_in"), "no_login")
        .when(~col("finished"), "cut_short")
        .when(col("failed_details") + col("failed_groups") > 0, "partial")
        .otherwise("complete")
    )
    return (
        report.fillna(0)
        .fillna(False)
        .withColumn("outcome", outcome)
        .drop("logged_in", "finished", "page_size")
    )


def land_feed_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest pages, details and groups from newly recorded runs into `out_dir` and return every run's outcome.

    Server-busy responses, timeouts, expired tokens and malformed bodies are treated as retryable. A run is
    `cut_short` if a page has no valid response, and `partial` if a listed order or its group has none.
    """
    landing_dir = resolve_output_dir(spark, out_dir)
    reports_table = Table(spark, f"{landing_dir}/fetch_reports")
    if (
        new_runs := find_new_documents(
            reports_table, read_table(spark, data_dir, "feed_runs"), "run_id"
        )
    ) is not None:
        reports_table.append(
            land_responses(
                new_runs, read_table(spark, data_dir, "feed_responses"), landing_dir
            )
        )
    return reports_table.read()

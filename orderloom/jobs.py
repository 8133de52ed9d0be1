"""Registry of jobs by name, for the CLI and external schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.plans.audits import paging as page_audits
from orderloom.plans.audits import reconciliation
from orderloom.plans.costing import (
    monthly,
    report,
    rollups,
    selection,
    shipping,
    validation,
    vat,
)
from orderloom.plans.customers import identity, loyalty, reach, towns
from orderloom.plans.daily import loading as daily_loading
from orderloom.plans.daily import paging, shops, trends
from orderloom.plans.daily import summary as daily_summary
from orderloom.plans.exports import (
    cleaning,
    folders,
    headers,
    loading,
    nightly,
    order_lines,
    publishing,
    report_books,
    routing,
    summary,
)
from orderloom.plans.intake import downloads, feeds, old_books, responses
from orderloom.plans.json_orders import flattening
from orderloom.plans.json_orders import orders as json_orders
from orderloom.plans.json_orders import shop_tables as json_shops
from orderloom.plans.models import (
    failure_risk,
    forecast,
    recommendations,
    segments,
    vat_rates,
)
from orderloom.plans.products import baskets, rankings
from orderloom.plans.sheets import blocks, layout, weeks
from orderloom.plans.xml_orders import archive, reports
from orderloom.plans.xml_orders import orders as xml_orders
from orderloom.plans.xml_orders import shop_tables as xml_shops
from orderloom.streaming import exports as export_streams
from orderloom.streaming import feeds as feed_streams

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "Intake": (
        feeds.feed_fetch,
        responses.land_feed_responses,
        downloads.land_downloads,
        downloads.land_download_folder,
        old_books.import_old_workbooks,
        old_books.import_workbook_folder,
    ),
    "Downloaded exports": (
        nightly.nightly_export_run,
        routing.export_file_routing,
        routing.suffix_duplicates,
        cleaning.clean_export,
        summary.day_file_summary,
        summary.summary_incremental,
        loading.append_load,
        publishing.publish_daily_summary,
        publishing.publish_cleaned,
        report_books.monthly_report_book,
        order_lines.order_lines_from_exports,
        folders.export_scan,
        folders.workbook_scan,
        headers.safe_headers,
        headers.export_type_inference,
        headers.union_ragged,
        headers.align_to_header,
    ),
    "Costing": (
        report.order_line_costing,
        report.other_orders_costing,
        report.other_orders_literal,
        monthly.monthly_report_refresh,
        validation.order_line_validation,
        selection.settled_orders,
        selection.filter_variants,
        shipping.classify_shipping,
        shipping.suggest_shipping_labels,
        vat.vat_dimension,
        rollups.order_totals,
        rollups.vat_by_rate,
        rollups.shipping_fee_report,
        rollups.missing_vat_skus,
    ),
    "Daily orders": (
        daily_loading.day_order_upsert,
        daily_summary.daily_summary_long,
        daily_summary.daily_summary_wide,
        trends.revenue_rollup,
        trends.daily_revenue_trend,
        trends.late_order_drift,
        trends.approx_order_value_quantiles,
        paging.paged_slice,
        shops.shops_excluding,
    ),
    "XML feed": (
        xml_shops.all_shops_run,
        xml_orders.xml_order_scan,
        xml_orders.xml_order_upsert,
        xml_orders.date_bounded_scan,
        xml_orders.xml_order_items,
        xml_orders.flatten_xml,
        xml_shops.today_orders,
        xml_shops.rolling_day_replace,
        xml_shops.monthly_week_batches,
        xml_shops.combine_parts,
        archive.daily_xml_archive,
        archive.weekly_xml_archive,
        reports.order_status_history,
        reports.campaign_revenue,
        reports.unpaid_order_aging,
    ),
    "JSON feed": (
        json_shops.monthly_week_batches_json,
        json_shops.rolling_day_replace_json,
        json_shops.today_orders_json,
        json_orders.json_envelope_unnest,
        json_orders.json_order_table,
        json_orders.stub_detail_gaps,
        flattening.flatten_json,
        flattening.flatten_json_wide,
        flattening.best_id_column,
        flattening.distinct_order_estimate,
        flattening.approx_json_key_profile,
    ),
    "Old workbooks": (
        blocks.blocks_from_markers,
        blocks.batch_distinct_orders,
        blocks.day_block_delete,
        weeks.existing_labels,
        weeks.missing_week_batches,
    ),
    "Across sources": (
        page_audits.paged_fetch_audit,
        reconciliation.export_reconciliation,
        reconciliation.xml_export_reconciliation,
        reconciliation.unified_orders,
    ),
    "Customers and products": (
        identity.customer_identity_clusters,
        loyalty.club_memberships,
        loyalty.customer_cohorts,
        reach.approx_distinct_orders,
        towns.normalise_text,
        rankings.top_products,
        rankings.approx_heavy_skus,
        baskets.basket_pairs,
        baskets.frequent_baskets,
    ),
    "Models": (
        vat_rates.predict_missing_vat,
        failure_risk.order_failure_risk,
        forecast.revenue_forecast,
        segments.customer_segments,
        recommendations.product_recommendations,
    ),
    "Sheets for staff": (
        layout.day_sheet_layout,
        layout.month_sheet_layout,
        layout.month_sheet_layout_json,
        layout.month_workbooks,
    ),
    "Streams": (
        export_streams.stream_export_intake,
        export_streams.stream_daily_summary,
        export_streams.stream_week_counts,
        export_streams.stream_line_costing,
        feed_streams.stream_xml_ingest,
        feed_streams.stream_status_board,
        feed_streams.stream_stub_detail_join,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}

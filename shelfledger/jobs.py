"""Job registry. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfledger.loading.order_documents import load_order_documents
from shelfledger.loading.stock_files import load_stock_log_files
from shelfledger.models.assortment import assortment_recommendations
from shelfledger.models.categories import category_imputation
from shelfledger.models.censored_demand import censored_demand_model
from shelfledger.models.demand_patterns import demand_pattern_clusters
from shelfledger.models.intermittent_demand import intermittent_demand_forecast
from shelfledger.models.stockout_risk import stockout_risk_model
from shelfledger.models.weekly_demand import weekly_demand_forecast
from shelfledger.plans.catalog.history import product_history
from shelfledger.plans.catalog.relisting import relisted_variant_groups
from shelfledger.plans.catalog.snapshot import product_daily_snapshot
from shelfledger.plans.planning.backtest import replenishment_backtest
from shelfledger.plans.planning.performance import dead_stock, weekly_sell_through
from shelfledger.plans.planning.replenishment import (
    days_of_cover,
    reorder_suggestions,
    stock_transfer_plan,
)
from shelfledger.plans.planning.shelf_days import location_sku_daily
from shelfledger.plans.planning.shortages import (
    lost_sales_estimate,
    phantom_stock,
    stockout_causes,
)
from shelfledger.plans.planning.valuation import (
    inventory_turnover,
    inventory_valuation,
    margin_return_on_stock,
)
from shelfledger.plans.publishing.dashboard import (
    inventory_sales_master,
    publish_daily_inventory_sales,
    unlocated_sales_grid,
)
from shelfledger.plans.publishing.extract import export_sorted_extract
from shelfledger.plans.publishing.merge import merge_daily_inventory_sales
from shelfledger.plans.publishing.nightly import (
    publish_named_tables,
    refresh_all_tables,
)
from shelfledger.plans.publishing.product_inventory import (
    backfill_product_inventory,
    publish_product_inventory,
)
from shelfledger.plans.publishing.variant_sales import publish_hourly_variant_sales
from shelfledger.plans.purchasing.costs import purchase_price_variance
from shelfledger.plans.purchasing.position import publish_inventory_position
from shelfledger.plans.purchasing.reordering import reorder_with_open_orders
from shelfledger.plans.purchasing.shelving import delivery_matching
from shelfledger.plans.purchasing.suppliers import supplier_lead_times
from shelfledger.plans.quality.run_audits import (
    sales_reconciliation,
    sales_without_stock,
    stage_row_counts,
    trailing_sales_inflation,
)
from shelfledger.plans.quality.source_audits import (
    catalog_load_audit,
    current_flag_audit,
    house_account_near_misses,
    late_arrival_profile,
    local_date_audit,
)
from shelfledger.plans.quality.source_rules import validate_sources
from shelfledger.plans.sales.assortment import (
    abc_xyz_classes,
    category_margin_rollup,
    vendor_refund_rates,
)
from shelfledger.plans.sales.baskets import (
    basket_pairs,
    copurchase_rank,
    frequent_baskets,
)
from shelfledger.plans.sales.estimates import (
    approx_best_sellers,
    approx_distinct_buyers,
)
from shelfledger.plans.sales.fact import (
    sales_day_totals,
    sales_fact,
    sales_fact_margins,
)
from shelfledger.plans.sales.lines import line_discount_totals, net_order_lines
from shelfledger.plans.sales.locations import (
    allocate_unlocated_sales,
    hourly_demand_profile,
    location_weekly_summary,
    top_sellers_weekly,
)
from shelfledger.plans.sales.pricing import (
    price_elasticity,
    price_history,
    promotion_uplift,
)
from shelfledger.plans.stock.against_sales import (
    shrinkage_reconciliation,
    stock_at_sale_time,
)
from shelfledger.plans.stock.closing_reports import (
    approx_stock_quantiles,
    cycle_count_sample,
    stockout_episodes,
)
from shelfledger.plans.stock.current import upsert_current_stock
from shelfledger.plans.stock.levels import daily_inventory
from shelfledger.plans.stock.movements import (
    shelf_availability,
    stock_age_fifo,
    stock_entry_outliers,
    stock_movements,
)
from shelfledger.plans.stock.updates import (
    inventory_intervals,
    inventory_last_per_day,
    inventory_updates,
)
from shelfledger.streaming.closing_stock import stream_daily_inventory
from shelfledger.streaming.refunds import stream_refund_matching
from shelfledger.streaming.restocking import stream_restock_visits
from shelfledger.streaming.sales import stream_hourly_sales, stream_trailing_sales
from shelfledger.streaming.stock_log import stream_stock_log_ingest
from shelfledger.streaming.stockouts import stream_stockout_alerts

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Publishing": (
        refresh_all_tables,
        publish_named_tables,
        publish_product_inventory,
        publish_hourly_variant_sales,
        publish_daily_inventory_sales,
        merge_daily_inventory_sales,
        backfill_product_inventory,
        export_sorted_extract,
        unlocated_sales_grid,
        inventory_sales_master,
    ),
    "Loading": (load_stock_log_files, load_order_documents),
    "Stock": (
        inventory_updates,
        inventory_intervals,
        inventory_last_per_day,
        daily_inventory,
        upsert_current_stock,
        stockout_episodes,
        approx_stock_quantiles,
        cycle_count_sample,
        stock_movements,
        stock_entry_outliers,
        shelf_availability,
        stock_age_fifo,
        stock_at_sale_time,
        shrinkage_reconciliation,
    ),
    "Catalogue": (product_daily_snapshot, product_history, relisted_variant_groups),
    "Sales": (
        sales_fact,
        sales_day_totals,
        sales_fact_margins,
        line_discount_totals,
        net_order_lines,
        abc_xyz_classes,
        category_margin_rollup,
        vendor_refund_rates,
        top_sellers_weekly,
        hourly_demand_profile,
        location_weekly_summary,
        allocate_unlocated_sales,
        price_history,
        promotion_uplift,
        price_elasticity,
        basket_pairs,
        frequent_baskets,
        copurchase_rank,
        approx_distinct_buyers,
        approx_best_sellers,
    ),
    "Planning": (
        location_sku_daily,
        days_of_cover,
        reorder_suggestions,
        replenishment_backtest,
        stock_transfer_plan,
        lost_sales_estimate,
        stockout_causes,
        phantom_stock,
        weekly_sell_through,
        dead_stock,
        inventory_valuation,
        inventory_turnover,
        margin_return_on_stock,
    ),
    "Purchasing": (
        publish_inventory_position,
        supplier_lead_times,
        delivery_matching,
        reorder_with_open_orders,
        purchase_price_variance,
    ),
    "Quality": (
        validate_sources,
        catalog_load_audit,
        current_flag_audit,
        late_arrival_profile,
        local_date_audit,
        house_account_near_misses,
        stage_row_counts,
        sales_reconciliation,
        sales_without_stock,
        trailing_sales_inflation,
    ),
    "Streams": (
        stream_stock_log_ingest,
        stream_daily_inventory,
        stream_stockout_alerts,
        stream_restock_visits,
        stream_hourly_sales,
        stream_trailing_sales,
        stream_refund_matching,
    ),
    "Models": (
        intermittent_demand_forecast,
        weekly_demand_forecast,
        stockout_risk_model,
        censored_demand_model,
        assortment_recommendations,
        category_imputation,
        demand_pattern_clusters,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}

"""Declared schemas of the source tables. Timestamps are timezone-naive and represent UTC."""

SOURCE_SCHEMAS = {
    "inventory_levels": """
        inventory_item_id bigint, location_id bigint, available int, updated_at string,
        current_indicator boolean, _sdc_batched_at timestamp_ntz
    """,
    "product_variants": "id bigint, inventory_item_id bigint, _sdc_source_key_id bigint",
    "products": "id bigint, product_type string, title string",
    "locations": "id bigint, name string",
    "calendar_dates": "date date",
    "product_loads": """
        load_date timestamp_ntz, variant_id bigint, product_id bigint, product_name string,
        macro_category string, micro_category string, target_selection string, supplier_status string,
        unit_cost decimal(12,4)
    """,
    "shop_orders": """
        id bigint, created_at string, cancelled_at timestamp_ntz, location_id bigint,
        customer__first_name string, customer__last_name string, _sdc_batched_at timestamp_ntz
    """,
    "order_line_items": """
        id bigint, _sdc_source_key_id bigint, _sdc_level_0_id bigint, variant_id bigint, product_id bigint,
        title string, vendor string, fulfillment_status string, product_exists boolean,
        price_set__shop_money__amount string, quantity int, _sdc_batched_at timestamp_ntz
    """,
    "refund_line_items": """
        id bigint, line_item_id bigint, quantity int, subtotal decimal(12,2), _sdc_batched_at timestamp_ntz
    """,
    "discount_allocations": """
        _sdc_source_key_id bigint, _sdc_level_0_id bigint, amount_set__shop_money__amount decimal(12,2)
    """,
    "shop_suppliers": "id bigint, name string, quoted_days int",
    "purchase_orders": """
        id bigint, supplier_id bigint, location_id bigint, variant_id bigint, quantity int, unit_cost decimal(12,4),
        ordered_at timestamp_ntz, due_date date, cancelled_at timestamp_ntz, _sdc_batched_at timestamp_ntz
    """,
    "goods_receipts": """
        id bigint, purchase_order_id bigint, quantity int, received_at timestamp_ntz, _sdc_batched_at timestamp_ntz
    """,
}

# Source tables required by closing stock, the sales fact, and both combined.
STOCK_SOURCES = ("inventory_levels", "product_variants", "locations", "calendar_dates")
SALES_SOURCES = (
    "product_loads",
    "shop_orders",
    "order_line_items",
    "refund_line_items",
)
DASHBOARD_SOURCES = STOCK_SOURCES + SALES_SOURCES


class SchemaMismatchError(ValueError):
    """Raised when stored data does not match the schema that a job expects."""

"""Index of the DuckDB reference SQL kept beside the operators, by job name.

The SQL reads the raw tables as views named ``food_orders``, ``ab_assignments``,
``consumers`` and ``restaurants``.
"""

from cohortlab.operators import baskets, behaviour, breakdowns, kpis, orders, planning, population, privacy, profiling, quality

REFERENCE_SQL = {
    "normalize_orders": population.NORMALIZE_ORDERS_SQL,
    "arm_sizes": population.ARM_SIZES_SQL,
    "smallest_arm": population.SMALLEST_ARM_SQL,
    "balanced_sample": population.BALANCED_SAMPLE_SQL,
    "experiment_orders": population.EXPERIMENT_ORDERS_SQL,
    "arm_sizes_after_join": population.ARM_SIZES_AFTER_JOIN_SQL,
    "customers_in_both_arms": population.CUSTOMERS_IN_BOTH_ARMS_SQL,
    "arm_conversion": population.ARM_CONVERSION_SQL,
    "order_population_funnel": population.ORDER_POPULATION_FUNNEL_SQL,
    "orders_with_consumers": population.ORDERS_WITH_CONSUMERS_SQL,
    "orders_with_restaurants": population.ORDERS_WITH_RESTAURANTS_SQL,
    "customer_rollup": kpis.CUSTOMER_ROLLUP_SQL,
    "order_gaps": kpis.ORDER_GAPS_SQL,
    "arm_order_kpis": kpis.ARM_ORDER_KPIS_SQL,
    "arm_customer_kpis": kpis.ARM_CUSTOMER_KPIS_SQL,
    "arm_order_gap": kpis.ARM_ORDER_GAP_SQL,
    "arm_weekend_share": kpis.ARM_WEEKEND_SHARE_SQL,
    "arm_scorecard": kpis.ARM_SCORECARD_SQL,
    "experiment_totals": kpis.EXPERIMENT_TOTALS_SQL,
    "arm_shares": kpis.ARM_SHARES_SQL,
    "weekend_split": kpis.WEEKEND_SPLIT_SQL,
    "platform_kpis": breakdowns.PLATFORM_KPIS_SQL,
    "district_kpis": breakdowns.DISTRICT_KPIS_SQL,
    "district_kpis_by_arm": breakdowns.DISTRICT_KPIS_BY_ARM_SQL,
    "top_districts_by_ticket": breakdowns.TOP_DISTRICTS_BY_TICKET_SQL,
    "top_districts_by_orders": breakdowns.TOP_DISTRICTS_BY_ORDERS_SQL,
    "ticket_by_weekday": breakdowns.TICKET_BY_WEEKDAY_SQL,
    "ticket_by_hour_band": breakdowns.TICKET_BY_HOUR_BAND_SQL,
    "daily_revenue": breakdowns.DAILY_REVENUE_SQL,
    "daily_revenue_by_arm": breakdowns.DAILY_REVENUE_BY_ARM_SQL,
    "daily_ticket": breakdowns.DAILY_TICKET_SQL,
    "daily_ticket_by_arm": breakdowns.DAILY_TICKET_BY_ARM_SQL,
    "daily_orders_by_arm": breakdowns.DAILY_ORDERS_BY_ARM_SQL,
    "cumulative_daily_kpis_by_arm": breakdowns.CUMULATIVE_DAILY_KPIS_BY_ARM_SQL,
    "merchant_kpis_by_arm": breakdowns.MERCHANT_KPIS_BY_ARM_SQL,
    "price_range_kpis_by_arm": breakdowns.PRICE_RANGE_KPIS_BY_ARM_SQL,
    "language_kpis_by_arm": breakdowns.LANGUAGE_KPIS_BY_ARM_SQL,
    "basket_size_by_arm": breakdowns.BASKET_SIZE_BY_ARM_SQL,
    "null_report": profiling.NULL_REPORT_SQL,
    "raw_orders_null_report": profiling.RAW_ORDERS_NULL_REPORT_SQL,
    "amount_histogram": profiling.AMOUNT_HISTOGRAM_SQL,
    "gap_days_histogram_by_arm": profiling.GAP_DAYS_HISTOGRAM_BY_ARM_SQL,
    "order_features": profiling.ORDER_FEATURES_SQL,
    "validate_orders": quality.VALIDATE_ORDERS_SQL,
    "validate_assignments": quality.VALIDATE_ASSIGNMENTS_SQL,
    "weekly_kpis_by_arm": breakdowns.WEEKLY_KPIS_BY_ARM_SQL,
    "daily_revenue_revisions": breakdowns.DAILY_REVENUE_REVISIONS_SQL,
    "minimum_detectable_lift": planning.MINIMUM_DETECTABLE_LIFT_SQL,
    "next_test_assignment": planning.NEXT_TEST_ASSIGNMENT_SQL,
    "order_dedup": orders.ORDER_DEDUP_SQL,
    "arrival_delay_report": orders.ARRIVAL_DELAY_REPORT_SQL,
    "price_in_force": baskets.PRICE_IN_FORCE_SQL,
    "order_sessions": behaviour.ORDER_SESSIONS_SQL,
    "erase_closed_accounts": privacy.ERASE_CLOSED_ACCOUNTS_SQL,
}

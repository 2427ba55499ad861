"""Every job by name, for the command line runner."""

from __future__ import annotations

from shelfmart.plans import analytics, backfill, checks, columns, incremental, marts, nightly, pages, price_analysis, repair, reports, staging

JOBS = {
    "fact_grid_prices": marts.fact_grid_prices,
    "fact_api_prices": marts.fact_api_prices,
    "stage_prices": marts.stage_grid_prices,
    "distinct_brands": marts.grid_distinct_brands,
    "distinct_categories": marts.grid_distinct_categories,
    "backfill_fact_history": marts.backfill_fact_history,
    "dim_dates": marts.calendar,
    "dim_brands_incremental": incremental.dim_brands_incremental,
    "dim_categories_incremental": incremental.dim_categories_incremental,
    "fact_prices_incremental": incremental.fact_prices_incremental,
    "daily_mart_refresh": incremental.daily_mart_refresh,
    "check_mart": incremental.check_stored_mart,
    "nightly_mart_runs": nightly.nightly_mart_runs,
    "repair_stored_mart": repair.repair_stored_mart,
    "run_backfill_requests": backfill.run_backfill_requests,
    "reconcile_mart": backfill.reconcile_mart,
    "dim_products": reports.dim_products,
    "monthly_price_report": reports.monthly_price_report,
    "stage_fetched_pages": pages.stage_fetched_pages,
    "missed_pages": pages.missed_pages,
    "all_shops_price_fact": price_analysis.all_shops_price_fact,
    "household_price_index": price_analysis.household_price_index,
    "unfounded_old_prices": price_analysis.unfounded_old_prices,
    "cheapest_shop_by_product": price_analysis.cheapest_shop_by_product,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_relationships": checks.check_relationships,
    "join_dimensions": checks.join_dimensions,
    "anti_join_new_keys": checks.anti_join_new_keys,
    "map_columns": columns.map_columns,
    "affix_columns": columns.affix_columns,
    "snake_case_columns": columns.snake_case_columns,
    "trim_columns": columns.trim_columns,
    "cast_columns": columns.cast_columns,
    "expand_epoch": columns.expand_epoch,
    "impute_from_columns": columns.impute_from_columns,
    "impute_timestamp": columns.impute_timestamp,
    "add_lineage": columns.add_lineage,
    "tag_source": columns.tag_source,
    "resolve_date_phrase": columns.resolve_date_phrases,
    "expand_date_range": columns.expand_date_range,
    "surrogate_key": columns.surrogate_key,
    "hash_columns": columns.hash_columns,
    "natural_keys": columns.natural_keys,
    "split_hierarchy": columns.split_hierarchy,
    "parse_price": columns.parse_prices,
    "clean_url": columns.clean_urls,
    "absolute_url": columns.absolute_urls,
    "category_from_url": columns.category_from_url,
    "date_parts": columns.date_parts,
    "filter_required": columns.filter_required,
    "filter_latest_day": columns.filter_latest_day,
    "latest_per_key": columns.latest_per_key,
    "dedupe_by_max_date": columns.dedupe_by_max_date,
    "nested_to_json": columns.nested_to_json,
    "explode_arrays": columns.explode_arrays,
    "unstack_structs": columns.unstack_structs,
    "split_chunks": columns.split_chunks,
    "stage_grid_observations": staging.stage_grid_observations,
    "stage_api_observations": staging.stage_api_observations,
    "stage_storefront_observations": staging.stage_storefront_observations,
    "scan_staged": staging.scan_staged,
    "load_source_full_history": staging.load_source_full_history,
    "scan_source_table": staging.scan_source_table,
    "daily_price_changes": analytics.daily_price_changes,
    "price_history_spells": analytics.price_history_spells,
    "discount_consistency": analytics.discount_consistency,
    "category_price_index": analytics.category_price_index,
    "stock_out_spells": analytics.stock_out_spells,
    "product_presence": analytics.product_presence,
    "cross_shop_brand_prices": analytics.cross_shop_brand_prices,
    "approx_daily_distinct_products": analytics.approx_daily_distinct_products,
    "approx_category_price_quantiles": analytics.approx_category_price_quantiles,
    "product_identity_components": analytics.product_identity_components,
    "cross_shop_product_match": analytics.cross_shop_product_match,
    "brand_imputation_model": analytics.brand_imputation_model,
    "price_forecast_next_day": analytics.price_forecast_next_day,
    "sponsored_listing_share": analytics.sponsored_listing_share,
    "late_arrivals": analytics.late_arrivals,
    "validate_feed_rows": analytics.validate_feed_rows,
    "fuzzy_match_brand": analytics.fuzzy_match_brand,
}

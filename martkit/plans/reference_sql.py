"""Reference SQL of the named queries, keyed by query name.

The statements are DuckDB SQL over the input tables registered as views
under their own names. They state what each query returns in plain SQL
and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from martkit.plans import events_sql as EV
from martkit.plans import retail_sql as R


def reference_sql() -> dict[str, str]:
    sql = {
        "retail_stage": R.STAGING_SQL,
        "retail_rejects": R.REJECTS_SQL,
        "retail_constraint_summary": R.CONSTRAINT_SUMMARY_SQL,
        "keyed_staging": R.KEYED_STAGING_SQL,
        "link_sales": R.LINK_SALES_SQL,
        "mart_region_category": R.REGION_CATEGORY_MART_SQL,
        "mart_customer_segment": R.CUSTOMER_SEGMENT_MART_SQL,
        "mart_city_category": R.CITY_CATEGORY_MART_SQL,
        "report_segment_margin": R.SEGMENT_MARGIN_SQL,
        "report_region_leaders": R.REGION_LEADERS_SQL,
        "report_segment_preferences": R.SEGMENT_PREFERENCES_SQL,
        "top_subcategories_per_region": R.TOP_SUBCATEGORIES_SQL,
        "vault_link_integrity": R.LINK_INTEGRITY_SQL,
        "transaction_key_conflicts": R.TRANSACTION_KEY_CONFLICTS_SQL,
        "vault_staging_reconciliation": R.RECONCILIATION_SQL,
        "sat_transaction_history": R.TRANSACTION_VERSIONS_SQL,
        "report_top_profit": R.TOP_PROFIT_SQL,
        "location_attribute_conflicts": R.LOCATION_ATTRIBUTE_CONFLICTS_SQL,
    }
    sql.update({
        "route_messages": EV.ROUTE_MESSAGES_SQL,
        "route_totals": EV.ROUTE_TOTALS_SQL,
        "bundle_messages": EV.BUNDLE_MESSAGES_SQL,
        "feed_response_checks": EV.FEED_CHECKS_SQL,
        "position_feed_load": EV.POSITION_TABLE_SQL,
        "position_feed_incremental": EV.POSITION_TABLE_SQL,
        "feed_freshness_stats": EV.FRESHNESS_SQL,
        "positions_in_range": EV.POSITIONS_IN_RANGE_SQL,
        "position_conflicts": EV.POSITION_CONFLICTS_SQL,
        "feed_daily_availability": EV.DAILY_AVAILABILITY_SQL,
        "feed_outages": EV.OUTAGES_SQL,
        "error_digest": EV.ERROR_DIGEST_SQL,
        "skill_pairs": EV.MENTION_PAIRS_SQL,
        "skill_demand_trend": EV.DEMAND_TREND_SQL,
        "access_grant_usage": EV.GRANT_USAGE_SQL,
        "access_audit": EV.ACCESS_AUDIT_SQL,
        "access_denials_by_user": EV.DENIALS_BY_USER_SQL,
        "skill_mention_ranking": EV.MENTION_RANKING_SQL,
    })
    for name, text in R.HUB_SQL.items():
        sql[f"hub_{name}"] = text
    for name, text in R.SATELLITE_SQL.items():
        sql[f"sat_{name}"] = text
    return sql

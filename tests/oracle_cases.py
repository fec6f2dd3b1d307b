"""Queries paired with the reference SQL that states their result."""

from __future__ import annotations

from subscriber_analytics.plans import refresh, table_tests
from subscriber_analytics.plans import calendars as K
from subscriber_analytics.plans import expectation_reports, lifecycle, measure_reports, quarantine, receivables
from subscriber_analytics.plans import checks as C
from subscriber_analytics.plans import history as H
from subscriber_analytics.plans import kpis
from subscriber_analytics.plans import measures as M
from subscriber_analytics.plans import network_marts as N
from subscriber_analytics.plans import quality as Q
from subscriber_analytics.plans import series as S
from subscriber_analytics.plans import silver
from subscriber_analytics.plans import utilities as U
from subscriber_analytics.streaming import jobs as J

CASES = {
    "arpu": (kpis.run_arpu, kpis.ARPU_SQL),
    "customer_retention_rate": (kpis.run_customer_retention_rate, kpis.RETENTION_RATE_SQL),
    "customer_lifetime_value": (kpis.run_customer_lifetime_value, kpis.CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_acquisition_cost": (kpis.run_customer_acquisition_cost, kpis.CUSTOMER_ACQUISITION_COST_SQL),
    "service_adoption_rate": (kpis.run_service_adoption_rate, kpis.SERVICE_ADOPTION_RATE_SQL),
    "invoice_orphan_customers": (kpis.run_invoice_orphan_customers, kpis.INVOICE_ORPHAN_CUSTOMERS_SQL),
    "dim_customer": (silver.run_dim_customer, silver.DIM_CUSTOMER_SQL),
    "dim_service": (silver.run_dim_service, silver.DIM_SERVICE_SQL),
    "dim_campaign": (silver.run_dim_campaign, silver.DIM_CAMPAIGN_SQL),
    "dim_support_ticket": (silver.run_dim_support_ticket, silver.DIM_SUPPORT_TICKET_SQL),
    "fact_billing": (silver.run_fact_billing, silver.FACT_BILLING_SQL),
    "fact_service_assignment": (silver.run_fact_service_assignment, silver.FACT_SERVICE_ASSIGNMENT_SQL),
    "fact_network_usage": (silver.run_fact_network_usage, silver.FACT_NETWORK_USAGE_SQL),
    "fact_network_outage": (silver.run_fact_network_outage, silver.FACT_NETWORK_OUTAGE_SQL),
    "fact_support_interaction": (silver.run_fact_support_interaction, silver.FACT_SUPPORT_INTERACTION_SQL),
    "fact_campaign_response": (silver.run_fact_campaign_response, silver.FACT_CAMPAIGN_RESPONSE_SQL),
    "customer_contact_cleansing": (U.run_customer_contact_cleansing, U.CUSTOMER_CONTACT_CLEANSING_SQL),
    "customer_pii_hashing": (U.run_customer_pii_hashing, U.CUSTOMER_PII_HASHING_SQL),
    "service_type_standardization": (U.run_service_type_standardization, U.SERVICE_TYPE_STANDARDIZATION_SQL),
    "ticket_empty_strings_to_null": (U.run_ticket_empty_strings_to_null, U.TICKET_EMPTY_STRINGS_TO_NULL_SQL),
    "invoice_amount_bands": (U.run_invoice_amount_bands, U.INVOICE_AMOUNT_BANDS_SQL),
    "invoice_safe_arithmetic": (U.run_invoice_safe_arithmetic, U.INVOICE_SAFE_ARITHMETIC_SQL),
    "customer_surrogate_keys": (U.run_customer_surrogate_keys, U.CUSTOMER_SURROGATE_KEYS_SQL),
    "page_url_parts": (U.run_page_url_parts, U.PAGE_URL_PARTS_SQL),
    "customer_age_and_tenure": (U.run_customer_age_and_tenure, U.CUSTOMER_AGE_AND_TENURE_SQL),
    "invoice_relative_periods": (U.run_invoice_relative_periods, U.INVOICE_RELATIVE_PERIODS_SQL),
    "outage_time_conversions": (U.run_outage_time_conversions, U.OUTAGE_TIME_CONVERSIONS_SQL),
    "assignment_contract_status": (U.run_assignment_contract_status, U.ASSIGNMENT_CONTRACT_STATUS_SQL),
    "customer_attribute_unpivot": (U.run_customer_attribute_unpivot, U.CUSTOMER_ATTRIBUTE_UNPIVOT_SQL),
    "incident_union": (U.run_incident_union, U.INCIDENT_UNION_SQL),
    "outage_patterns": (N.run_outage_patterns, N.OUTAGE_PATTERNS_SQL),
    "outage_resolution_effectiveness": (N.run_outage_resolution_effectiveness, N.OUTAGE_RESOLUTION_EFFECTIVENESS_SQL),
    "revenue_measures_by_period": (M.run_revenue_measures_by_period, M.REVENUE_MEASURES_BY_PERIOD_SQL),
    "retention_measures_by_month": (M.run_retention_measures_by_month, M.RETENTION_MEASURES_BY_MONTH_SQL),
    "acquisition_cost_measure": (M.run_acquisition_cost_measure, M.ACQUISITION_COST_MEASURE_SQL),
    "service_adoption_measure": (M.run_service_adoption_measure, M.SERVICE_ADOPTION_MEASURE_SQL),
    "ticket_resolution_days_by_month": (M.run_ticket_resolution_days_by_month, M.TICKET_RESOLUTION_DAYS_BY_MONTH_SQL),
    "outage_minutes_by_month": (M.run_outage_minutes_by_month, M.OUTAGE_MINUTES_BY_MONTH_SQL),
    "data_usage_per_assignment_by_month": (M.run_data_usage_per_assignment_by_month, M.DATA_USAGE_PER_ASSIGNMENT_BY_MONTH_SQL),
    "revenue_by_perspective": (M.run_revenue_by_perspective, M.REVENUE_BY_PERSPECTIVE_SQL),
    "revenue_by_customer_attribute": (M.run_revenue_by_customer_attribute, M.REVENUE_BY_CUSTOMER_ATTRIBUTE_SQL),
    "usage_duplicate_keys": (Q.run_usage_duplicate_keys, Q.USAGE_DUPLICATE_KEYS_SQL),
    "invoice_line_audit": (Q.run_invoice_line_audit, Q.INVOICE_LINE_AUDIT_SQL),
    "usage_missing_days": (Q.run_usage_missing_days, Q.USAGE_MISSING_DAYS_SQL),
    "temporal_order_violations": (Q.run_temporal_order_violations, Q.TEMPORAL_ORDER_VIOLATIONS_SQL),
    "assignment_range_overlaps": (Q.run_assignment_range_overlaps, Q.ASSIGNMENT_RANGE_OVERLAPS_SQL),
    "invoice_month_sequence_gaps": (Q.run_invoice_month_sequence_gaps, Q.INVOICE_MONTH_SEQUENCE_GAPS_SQL),
    "paid_invoice_payment_reconciliation": (Q.run_paid_invoice_payment_reconciliation, Q.PAID_INVOICE_PAYMENT_RECONCILIATION_SQL),
    "usage_column_profile": (Q.run_usage_column_profile, Q.USAGE_COLUMN_PROFILE_SQL),
    "customer_validation_report": (C.run_customer_validation_report, C.CUSTOMER_VALIDATION_REPORT_SQL),
    "customer_text_pattern_checks": (C.run_customer_text_pattern_checks, C.CUSTOMER_TEXT_PATTERN_CHECKS_SQL),
    "outage_value_set_checks": (C.run_outage_value_set_checks, C.OUTAGE_VALUE_SET_CHECKS_SQL),
    "source_column_checks": (C.run_source_column_checks, C.SOURCE_COLUMN_CHECKS_SQL),
    "source_freshness": (C.run_source_freshness, C.SOURCE_FRESHNESS_SQL),
    "usage_type_distribution_check": (C.run_usage_type_distribution_check, C.USAGE_TYPE_DISTRIBUTION_CHECK_SQL),
    "usage_trend_check": (C.run_usage_trend_check, C.USAGE_TREND_CHECK_SQL),
    "usage_daily_anomalies": (C.run_usage_daily_anomalies, C.USAGE_DAILY_ANOMALIES_SQL),
    "usage_moving_stdev_outliers": (S.run_usage_moving_stdev_outliers, S.USAGE_MOVING_STDEV_OUTLIERS_SQL),
    "region_impact_zscore_outliers": (S.run_region_impact_zscore_outliers, S.REGION_IMPACT_ZSCORE_OUTLIERS_SQL),
    "usage_deduplicate": (S.run_usage_deduplicate, S.USAGE_DEDUPLICATE_SQL),
    "usage_type_pivot": (S.run_usage_type_pivot, S.USAGE_TYPE_PIVOT_SQL),
    "top_outage_causes": (S.run_top_outage_causes, S.TOP_OUTAGE_CAUSES_SQL),
    "ticket_date_enrichment": (K.run_ticket_date_enrichment, K.TICKET_DATE_ENRICHMENT_SQL),
    "customer_history": (H.run_customer_history, H.CUSTOMER_HISTORY_SQL),
    "customer_change_set": (H.run_customer_change_set, H.CUSTOMER_CHANGE_SET_SQL),
    "customer_history_initial_load": (H.run_customer_history_initial_load, H.CUSTOMER_HISTORY_INITIAL_LOAD_SQL),
    "invoice_payment_latency": (receivables.run_invoice_payment_latency, receivables.INVOICE_PAYMENT_LATENCY_SQL),
    "receivables_aging": (receivables.run_receivables_aging, receivables.RECEIVABLES_AGING_SQL),
    "invoice_customer_version": (receivables.run_invoice_customer_version, receivables.INVOICE_CUSTOMER_VERSION_SQL),
    "assignment_usage_gaps": (lifecycle.run_assignment_usage_gaps, lifecycle.ASSIGNMENT_USAGE_GAPS_SQL),
    "customer_retention_cohorts": (lifecycle.run_customer_retention_cohorts, lifecycle.CUSTOMER_RETENTION_COHORTS_SQL),
    "campaign_return": (lifecycle.run_campaign_return, lifecycle.CAMPAIGN_RETURN_SQL),
    "row_value_expectations": (expectation_reports.run_row_value_expectations, expectation_reports.ROW_VALUE_EXPECTATIONS_SQL),
    "statistic_bounds_report": (expectation_reports.run_statistic_bounds_report, expectation_reports.STATISTIC_BOUNDS_REPORT_SQL),
    "measures_by_period": (measure_reports.run_measures_by_period, measure_reports.MEASURES_BY_PERIOD_SQL),
    "measures_by_linked_attribute": (measure_reports.run_measures_by_linked_attribute, measure_reports.MEASURES_BY_LINKED_ATTRIBUTE_SQL),
    "outage_recurrence_by_region": (N.run_outage_recurrence_by_region, N.OUTAGE_RECURRENCE_BY_REGION_SQL),
    "silver_reject_quarantine": (quarantine.run_silver_reject_quarantine, quarantine.SILVER_REJECT_QUARANTINE_SQL),
    "customer_360_refresh": (refresh.run_customer_360_refresh, refresh.CUSTOMER_360_REFRESH_SQL),
    "generic_table_tests": (table_tests.run_generic_table_tests, table_tests.GENERIC_TABLE_TESTS_SQL),
    "usage_incremental_merge": (J.run_usage_incremental_merge, J.USAGE_INCREMENTAL_MERGE_SQL),
}

"""Declared schemas of the raw (bronze) extracts.

Every column is nullable: the silver rules need the bad rows in order to
reject them.  ``dec`` is decimal(18,2) and ``ts`` a timestamp without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(),
    "dec": T.DecimalType(18, 2),
    "date": T.DateType(),
    "ts": T.TimestampNTZType(),
    "bool": T.BooleanType(),
    "str": T.StringType(),
}

# Column lists of the seventeen raw sources, keyed by table name.  A column
# given without a type is a string.
BRONZE_COLUMNS = {
    "crm_customers": "customer_id long, first_name, middle_name, last_name, email, phone, date_of_birth date, address_line1, address_line2, city, state, zip_code, country, customer_segment, customer_tier, start_date date, status, note, created_at ts, updated_at ts",
    "crm_accounts": "account_id long, customer_id long, account_type, creation_date date, status, currency_code, billing_address, shipping_address, account_balance dec, note, created_at ts, updated_at ts",
    "crm_contacts": "contact_id long, customer_id long, contact_type, contact_value, is_primary bool, contact_label, note, created_at ts, updated_at ts",
    "crm_opportunities": "opportunity_id long, account_id long, stage, pipeline_stage, amount dec, probability_of_close dec, close_date date, assigned_sales_rep, next_step, note, created_at ts, updated_at ts",
    "bil_invoices": "invoice_id long, customer_id long, invoice_date date, due_date date, total_amount dec, tax_amount dec, discount_amount dec, currency_code, status, note, created_at ts, updated_at ts",
    "bil_invoice_items": "item_id long, invoice_id long, item_code, description, quantity long, unit_price dec, tax_rate dec, discount_rate dec, line_total dec, created_at ts, updated_at ts",
    "bil_payments": "payment_id long, invoice_id long, payment_date date, amount dec, payment_method, transaction_id, currency_code, note, created_at ts, updated_at ts",
    "prv_services": "service_id long, service_name, service_type, description, monthly_cost dec, active_flag bool, provisioning_team, created_date date, updated_at ts",
    "prv_service_assignments": "assignment_id long, service_id long, customer_id long, start_date date, end_date date, status, provisioning_status, last_modified_date ts, note, created_at ts, updated_at ts",
    "nwk_usage": "usage_id long, assignment_id long, usage_date date, usage_type, data_consumed dec, usage_unit, usage_peak dec, usage_cost dec, created_at ts, updated_at ts",
    "nwk_outages": "outage_id long, assignment_id long, start_time ts, end_time ts, outage_type, region, impacted_customers_count long, cause, resolution, created_at ts, updated_at ts",
    "nwk_equipment": "equipment_id long, assignment_id long, equipment_type, model, serial_number, firmware_version, ip_address, mac_address, location, status, last_maintenance_date date, created_at ts, updated_at ts",
    "sup_tickets": "ticket_id long, customer_id long, created_date ts, status, priority, subject, description, channel_of_contact, assigned_agent, resolution_date ts, created_at ts, updated_at ts",
    "sup_ticket_notes": "note_id long, ticket_id long, note_date ts, note_author, note_text, internal_flag bool, created_at ts, updated_at ts",
    "sup_kb_articles": "kb_article_id long, title, content, category, article_author, version_number, external_link, last_updated ts, created_at ts, updated_at ts",
    "mkt_campaigns": "campaign_id long, name, campaign_type, objective, target_audience, conversion_goal, start_date date, end_date date, budget dec, created_at ts, updated_at ts",
    "mkt_campaign_targets": "target_id long, campaign_id long, customer_id long, assigned_date date, status, last_contact_date date, channel, response_flag bool, created_at ts, updated_at ts",
}

# The twelve sources every layer build reads.
CORE_SOURCES = (
    "crm_customers", "crm_accounts", "prv_services", "prv_service_assignments",
    "bil_invoices", "bil_invoice_items", "bil_payments", "nwk_usage",
    "nwk_outages", "sup_tickets", "mkt_campaigns", "mkt_campaign_targets",
)


def parse_columns(spec: str) -> T.StructType:
    """Turn ``"a long, b, c date"`` into a nullable StructType."""
    fields = []
    for part in spec.split(","):
        tokens = part.split()
        name = tokens[0]
        kind = tokens[1] if len(tokens) > 1 else "str"
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


def bronze_schema(name: str) -> T.StructType:
    """Declared schema of one raw source."""
    try:
        return parse_columns(BRONZE_COLUMNS[name])
    except KeyError:
        raise KeyError(f"unknown source table {name!r}") from None

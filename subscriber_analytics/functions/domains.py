"""Valid values of the coded columns, in their canonical order.

Comparisons against these lists are exact and case-sensitive; dirty forms
such as ``residential`` or `` Active `` are outside the domain.
"""

# Customer segment, tier and status values accepted by the silver layer.
CUSTOMER_SEGMENTS = ("Residential", "SMB", "Enterprise", "Government")
CUSTOMER_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
CUSTOMER_STATUSES = ("Active", "Inactive", "Suspended", "Closed")
# Account types and contact labels.
ACCOUNT_TYPES = ("Individual", "Business", "Government")
CONTACT_LABELS = ("Home", "Work", "Mobile", "Other")
# Opportunity stages of the sales pipeline.
OPPORTUNITY_STAGES = ("Prospecting", "Qualification", "Needs Analysis", "Value Proposition",
                      "Negotiation", "Closed Won", "Closed Lost")
# Billing.
INVOICE_STATUSES = ("Issued", "Paid", "Overdue", "Cancelled")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Bank Transfer", "Check", "Cash")
# Provisioning.
SERVICE_TYPES = ("Internet", "Voice", "TV", "Mobile")
ASSIGNMENT_STATUSES = ("Active", "Inactive", "Suspended", "Terminated")
PROVISIONING_STATUSES = ("Pending", "In Progress", "Completed", "Failed")
# Network.
USAGE_TYPES = ("Upload", "Download", "Total")
USAGE_UNITS = ("KB", "MB", "GB", "TB")
OUTAGE_TYPES = ("Planned", "Unplanned")
OUTAGE_CAUSES = ("Equipment Failure", "Weather", "Maintenance", "Power Outage")
OUTAGE_REGIONS = ("North", "South", "East", "West", "Central")
# Support.
TICKET_STATUSES = ("Open", "In Progress", "Pending Customer", "Resolved", "Closed")
TICKET_PRIORITIES = ("Low", "Medium", "High", "Critical")
TICKET_CHANNELS = ("Phone", "Email", "Chat", "Web Form")
ARTICLE_CATEGORIES = ("Technical", "Billing", "Account", "General")
# Marketing.
CAMPAIGN_TYPES = ("Email", "SMS", "Social Media", "Direct Mail")
TARGET_STATUSES = ("Targeted", "Contacted", "Converted", "Unsubscribed")
TARGET_CHANNELS = ("Email", "SMS", "Phone", "Direct Mail")

# Keywords that mark a support ticket as network-related (lower case).
NETWORK_TICKET_KEYWORDS = ("network", "outage", "connection", "speed", "service")

"""Business thresholds, lookup tables and advice texts.

Numeric thresholds and word lists are the values the marts are defined by;
advice and cause wording is this library's own.
"""

from __future__ import annotations

# Application name -> category (eleven names); any other name is OTHER.
APP_CATEGORIES = {
    "Microsoft Teams": "PRODUCTIVITY",
    "Microsoft Office 365": "PRODUCTIVITY",
    "SharePoint Online": "PRODUCTIVITY",
    "Outlook Web App": "COMMUNICATION",
    "NIPR Email": "COMMUNICATION",
    "ServiceNow": "ITSM",
    "Salesforce CRM": "CRM",
    "SAP ERP": "ERP",
    "GCSS-Army": "ERP",
    "myPay (DFAS)": "FINANCE",
    "Defense Travel System": "FINANCE",
}
DEFAULT_APP_CATEGORY = "OTHER"

# Experience score ladder (sessions and transactions): <50 CRITICAL, <70 DEGRADED.
SCORE_CRITICAL_BELOW = 50.0
SCORE_DEGRADED_BELOW = 70.0

# Packet loss ladder (percent): >2 CRITICAL, >1 DEGRADED.
LOSS_CRITICAL_ABOVE = 2.0
LOSS_DEGRADED_ABOVE = 1.0

# OS versions that are out of support, and the latest version of each line.
UNSUPPORTED_OS_VERSIONS = ("7 SP1", "8.1", "XP")
LATEST_OS_VERSIONS = ("11 23H2", "17.4", "14")

# Check-in age ladder (days): >30 HIGH, >7 MEDIUM, else LOW.
CHECKIN_HIGH_ABOVE_DAYS = 30
CHECKIN_MEDIUM_ABOVE_DAYS = 7

# DNS response codes that count as failures, and domain fragments that flag a query.
DNS_FAILURE_CODES = ("NXDOMAIN", "SERVFAIL", "REFUSED", "TIMEOUT")
SUSPICIOUS_DOMAIN_WORDS = ("badactor", "suspicious", "malware", "c2", "botnet", "attacker")
# DNS server speed ladder (ms): >200 DEGRADED, >50 SLOW.
DNS_DEGRADED_ABOVE_MS = 200.0
DNS_SLOW_ABOVE_MS = 50.0

# Ticket SLA minutes per priority; other priorities get the default.
SLA_MINUTES = {"P1": 60, "P2": 240, "P3": 480}
SLA_DEFAULT_MINUTES = 1440
OPEN_TICKET_STATUSES = ("OPEN", "IN_PROGRESS")

# Infrastructure alert severity rank; others rank 5.
SEVERITY_RANK = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
SEVERITY_RANK_DEFAULT = 5

# Root-cause confidence by rounded loss: >3 91, >2 84, >1 76, else 68.
CONFIDENCE_STEPS = ((">", 3.0, 91.0), (">", 2.0, 84.0), (">", 1.0, 76.0))
CONFIDENCE_DEFAULT = 68.0

# Advice per packet-loss root cause (our wording).
ROOT_CAUSE_ADVICE = {
    "CONGESTION": "Add capacity or apply QoS shaping on the congested path",
    "HARDWARE_DEGRADATION": "Inspect and replace failing interface hardware or optics",
    "LINK_SATURATION": "Upgrade link bandwidth or rebalance traffic across links",
    "DUPLEX_MISMATCH": "Align speed and duplex settings on both link ends",
    "MTU_MISMATCH": "Make MTU consistent along the path",
    "BGP_INSTABILITY": "Review BGP peer stability, timers and route dampening",
}
ROOT_CAUSE_ADVICE_DEFAULT = "Investigate the segment and escalate to network engineering"

# Likely cause texts for degraded applications (our wording).
CAUSE_SLOW_RESPONSE = "Slow response times are the main driver of the low score"
CAUSE_ERRORS = "Elevated error rate is pulling the score down"
CAUSE_TIMEOUTS = "Transaction timeouts are the main driver of the low score"
CAUSE_FAILURES = "Failed transactions are elevated"
CAUSE_LATENCY = "Server response latency is elevated"

# Application transaction penalties by average response (ms).
RESPONSE_PENALTY_STEPS = ((">", 2000.0, 30.0), (">", 1000.0, 15.0), (">", 500.0, 5.0))

# Throughput proxies.
CONGESTION_PEAK_BYTES = 5_000_000
LATENCY_PROXY_STEPS = ((">", 5_000_000, 45.0), (">", 1_000_000, 20.0))
LATENCY_PROXY_DEFAULT = 8.0

# Alarm severity labels (numeric severity 0-5).
ALARM_SEVERITY_STEPS = ((">=", 5, "CRITICAL"), (">=", 4, "MAJOR"), (">=", 3, "MINOR"), (">=", 2, "WARNING"))
ALARM_PRIORITY = {"CRITICAL": "P1", "MAJOR": "P2", "MINOR": "P3"}

# Device poll utilisation ladder (percent): >=90 CRITICAL, >=80 DEGRADED.
UTIL_CRITICAL_AT = 90.0
UTIL_DEGRADED_AT = 80.0

# Inventory health score by status and age in days.
INVENTORY_DOWN_SCORE = 10.0
INVENTORY_AGE_STEPS = ((">", 180, 60.0), (">", 90, 75.0))
INVENTORY_DEFAULT_SCORE = 95.0

# Salary bands (lower bounds of bands 2..5).
SALARY_BANDS = (
    (50_000, "BAND_1_ENTRY"),
    (80_000, "BAND_2_MID"),
    (120_000, "BAND_3_SENIOR"),
    (180_000, "BAND_4_LEAD"),
)
TOP_SALARY_BAND = "BAND_5_EXEC"

# Feed catalogs for the status tables: (source_name, source_type, feed table).
ENDPOINT_CATALOG = (
    ("APP_SESSIONS", "APPLICATION_PERFORMANCE", "app_sessions"),
    ("SEGMENT_SAMPLES", "NETWORK_PERFORMANCE", "segment_samples"),
    ("ENDPOINTS", "DEVICE_MANAGEMENT", "endpoint_reports"),
    ("DNS_LOG", "DNS_DHCP_IPAM", "dns_log_lines"),
    ("TICKETS", "TICKETING_CRM", "tickets"),
    ("INFRA_ALERTS", "INFRASTRUCTURE_MONITORING", "infra_alerts"),
)
NETWORK_CATALOG = (
    ("ALARMS", "NETWORK_EVENT_MANAGEMENT", "alarms"),
    ("DEVICE_POLLS", "DEVICE_PERFORMANCE", "device_polls"),
    ("FLOWS", "NETWORK_FLOW_ANALYSIS", "flows"),
    ("APP_TRANSACTIONS", "APPLICATION_PERFORMANCE", "app_transactions"),
    ("THROUGHPUT", "NETWORK_THROUGHPUT", "throughput_samples"),
    ("INVENTORY", "NETWORK_INVENTORY", "inventory_records"),
)
# Configured quality and latency figures per feed; the DNS feed carries a warning.
STATUS_QUALITY = 98.5
STATUS_LATENCY_MS = 120
DNS_STATUS_QUALITY = 94.8
DNS_STATUS_LATENCY_MS = 380
DNS_STATUS_WARNING = "Parsed from syslog text; lines that do not match the query pattern are dropped"

"""Source names, tags and keywords shared across the library."""

# Names of the built-in sources, as registered in the store.
NEWS_FEED = "sans_isc"
VULNERABILITIES = "nvd_cve"
LISTINGS = "packetstorm"
REPUTATION = "virustotal"
CERTIFICATE_SEARCH = "crtsh_subdomains"
BUILT_IN_SOURCES = (
    NEWS_FEED,
    VULNERABILITIES,
    LISTINGS,
    REPUTATION,
    CERTIFICATE_SEARCH,
)

# Severity tags, from least to most severe.
SEVERITIES = ("low", "medium", "high", "critical")

# Verdicts a reputation lookup can return, most severe first, and the full set of verdict tags.
LOOKUP_VERDICTS = ("malicious", "suspicious", "harmless")
VERDICTS = (*LOOKUP_VERDICTS, "undetected")

# Tags that mark an observation as a vulnerability entry or as a host found on a certificate.
CVE_TAG = "cve"
SUBDOMAIN_TAG = "subdomain"

# Threat keywords matched against report text. Matches are emitted as tags in this order.
KEYWORDS = (
    "phishing",
    "ransomware",
    "malware",
    "botnet",
    "exploit",
    "cve",
    "apt",
    "credential",
    "scan",
    "vulnerability",
    "backdoor",
    "c2",
    "ddos",
    "supply chain",
    "zero-day",
    "0day",
)

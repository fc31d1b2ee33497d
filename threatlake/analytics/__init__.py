"""Analyses of collection health, threat keywords, vulnerabilities, domains and their infrastructure."""

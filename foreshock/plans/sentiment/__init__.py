"""Distress mention detection, tone scoring of headlines and news, and the daily sentiment table."""

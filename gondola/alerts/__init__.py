"""Alert rules, the alert log and the daily digest."""

"""Query plans: functions that transform the catalogue or a crawl into a DataFrame."""

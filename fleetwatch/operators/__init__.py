"""DataFrame-to-DataFrame operators: reports, episode state, probe parsing,
cycle evaluation, alerting and store maintenance."""

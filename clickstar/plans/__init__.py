"""Multi-table plans: the full build, the daily refresh and the incremental and
restartable loads of the session table."""

"""Multi-step plans: the account warehouse (star schema) and its loads."""

"""Multi-step jobs that write: loads, replays, audits, publishing and refreshes."""

"""DataFrame-to-DataFrame operators: staging, marts, audits, checks and analyses."""

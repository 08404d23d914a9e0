"""Jobs that write (daily settlement, backfill, exports, fee billing) and the named queries."""

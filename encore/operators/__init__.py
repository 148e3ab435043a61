"""DataFrame-to-DataFrame operators: ingest and merges, marts, reports, ad-hoc queries, checks."""

LISTENER = ("listener_id",)

"""Continuous and incremental forms of the flow jobs.

The status log lands as files; Structured Streaming reads them in arrival
order, and each job keeps its published table equal to the batch job over
everything read so far. Per-ticket lifecycles are held in the streaming
state store (a min and a max per ticket, partially aggregated before the
shuffle), and every micro-batch writes the tickets it changed. Downstream
tables (weekly series, trailing metrics, alerts) are corrected for exactly
the weeks and frames those tickets enter or leave.

Tables written here are version logs (see ``tables``): each micro-batch or
run writes one partition named by its batch id, overwriting it when a batch
is replayed after a failure, so restarting from the checkpoint never counts
a row twice. Readers take the latest version of each key.
"""

"""Structured Streaming jobs. Each function takes a streaming DataFrame and returns a `StreamJob` or a `StreamPipeline`.

The modules differ in the state they need:

- `relays`: stateless; each row is processed independently.
- `aggregates`: one small row per key, kept in Spark's state store.
- `views`: rows that are close in time. A trigger reads and updates only the affected time range of its tables.
- `trees`, `summaries`, `documents` and `tallies`: an entire trace, which may be far too large for one state key. They
  consume the change stream of its `blocks`, kept in the state store. `topology` chains them into the full backend.

None of these drops late rows, and their final results are independent of batch boundaries and input order. The
remaining modules use a watermark. They emit each result once, when it is final, and account for rows that arrive later:

- `watermarked`, `chain` and `activity`: sessions, joins and windows.
- `quiet` and `resends`: state that is processed and evicted by timers.
"""

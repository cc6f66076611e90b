"""Tables updated incrementally by Structured Streaming as filings and pages arrive.

Each function takes a streaming DataFrame and a directory, and returns a `runner.LiveTable`. Calling
it again with the same directory resumes the stream without losing or duplicating rows.

Filings can be amended or repeated years later, so streams have no watermark and never drop late
data. When a result depends on row order, the source must deliver its batches in order, or the
stream fails with an error. Rows within a batch may arrive in any order.
"""

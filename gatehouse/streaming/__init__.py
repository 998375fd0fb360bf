"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame, processes all available data and returns. Checkpoints are stored in
the warehouse, so the next call resumes where the last one finished or failed, without double counting.
Deliveries can arrive up to six months late and must still be included, so there are no watermarks: state
is kept in the target tables.
"""

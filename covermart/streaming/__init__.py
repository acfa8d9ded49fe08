"""Structured Streaming jobs that incrementally update tables as feed rows and policies arrive.

Partners resend records and policies can be recorded months late, so no job uses a watermark: late
data is never dropped, and results do not depend on arrival order. Each job stores its tables and
checkpoints in a subdirectory of ``output`` named after the job.
"""

"""Live tables maintained by Structured Streaming.

Late rows are never dropped, so no watermarks are used: results do not depend on arrival order,
micro-batch boundaries or restarts. Jobs persist their state in tables alongside their output.
"""

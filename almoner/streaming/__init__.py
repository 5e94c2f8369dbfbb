"""Streaming jobs that update tables incrementally as deposit or request files arrive.

Records may arrive months late and must still be counted, so no job uses a watermark. Jobs that need only a
running sum per key keep it in Spark's state store. Jobs that need historical rows store them in the
warehouse alongside their output.
"""

"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Input may be duplicated or arbitrarily late, so no watermark is safe and state is never evicted.
State therefore uses fine-grained keys (day or block of cells) and is kept in RocksDB rather than on the heap: a
micro-batch reads only the keys it touches, regardless of history size. All table writes are idempotent, so a job
restarted with the same ``output_dir`` resumes from its checkpoint without data loss or double counting.
"""

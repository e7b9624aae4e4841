"""Structured Streaming jobs over landing folders of the series and the feed.

Every job reads its source with a declared schema through the file stream
source, keeps its progress in a checkpoint folder and writes the merged rows of
each micro-batch with ``foreachBatch`` under the batch's number. A batch
replayed after a failure rewrites its own rows: the result is exactly-once
however the input was split and however often the job was stopped and restarted.
"""

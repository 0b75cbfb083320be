"""Structured Streaming jobs. Each job stores its outputs and checkpoint under one root directory.

No job uses a watermark to drop late messages. A consumer processing a backlog reads topic partitions at different
rates, so one partition can be weeks ahead of the others. Jobs that group by creation time therefore store their
state in tables partitioned by day or month, and each micro-batch updates only the affected partitions.
"""

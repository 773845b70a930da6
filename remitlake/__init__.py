"""remitlake: a Spark-native engine for peer-to-peer payment data.

It loads payment files and broker messages, validates every record, rejects
duplicates and unknown parties, flags suspicious payments with configurable
rules, keeps an audit trail of every load, builds a star schema from the
accepted payments, checks its quality and answers the dashboard reports.

Sub-packages:

* ``functions``  -- scalar column expressions (validation, dates, text).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- table readers, record/message decoding and sinks.
* ``plans``      -- composed jobs: loads, warehouse, views, reports.
* ``streaming``  -- the Structured Streaming loader.
"""

__version__ = "0.1.0"

"""rivulet: event-stream and change-feed analytics on Spark DataFrames.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column``
helpers (``rivulet.functions``, ``rivulet.operators``), readers and writers
(``rivulet.sources``, ``rivulet.sinks``), stateful streaming runners
(``rivulet.streaming``) and ready-made jobs that wire them together over a
folder of tables (``rivulet.plans``).
"""

__version__ = "0.1.0"

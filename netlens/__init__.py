"""netlens: PySpark jobs for ISP subscriber and network telemetry.

Collectors land raw router output (SNMP walks, MikroTik command listings),
Zabbix history and alert feeds as tables.  The jobs in this package turn them
into presence state (who is online, who dropped, who came back), per-subscriber
traffic reports, discovery inventories, gauges and enriched alert records.

Every job is a function from DataFrames to DataFrames; reading and writing
stay at the edges (:mod:`netlens.sources`, :mod:`netlens.sinks`), and
:mod:`netlens.plans` wires the two together per query.
"""

__version__ = "0.1.0"

"""slotscope: class and exam timetable analytics on Spark.

Delivered schedule lines are parsed into typed rows, cleaned, and summarized
into reports about seat utilization, enrollment, busy days and hours, online
and seminar offerings, room double bookings and exam load -- per semester and
department, building, course or time slot.  Every report is a DataFrame plan
built from Spark's own functions, so the same code runs on a laptop or a
cluster.

Where to start:

* ``slotscope.jobs`` -- every query as a function of ``(spark, folder)``;
* ``slotscope.plans`` -- the reports as functions of DataFrames;
* ``python -m slotscope list`` -- every job and what it computes.

Modules: ``sources`` (readers, parsers, writers), ``functions`` (column
expressions), ``operators`` (filters, aggregates, rankings, graph
components), ``plans`` (the reports and jobs), ``streaming`` (reports kept
current as lines arrive).
"""

"""meterline: mobile data-usage metering on Spark.

Handsets report how many bytes one user sent through one antenna with one app. This
package decodes those messages, archives them by UTC hour, totals bytes per antenna,
user, email and app in 5-minute (streaming) and hourly (batch) windows, reports users
over their hourly quota, and publishes the results to tables. A small set of table
operators also turns a yearly CSV series into chart coordinates.

Every operator is a plain `DataFrame -> DataFrame` function built from Spark SQL
built-ins, so Catalyst prunes, pushes down and plans the work; the same functions serve
batch DataFrames and Structured Streaming.
"""

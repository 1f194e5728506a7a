"""The jobs, each a function of DataFrames plus a ``*_job(spark, data_dir)`` form.

* ``cleaning``   clean city dimension and clean claim table
* ``reports``    city report and top prescribers (with gzip CSV export)
* ``claims``     claim totals, roll-ups, rankings, outliers, concentration
* ``catalog``    reports joined to the drug catalog
* ``cities``     checks and reports on the city dimension
* ``quality``    profiles, missing counts, audits, quarantine, schema checks
* ``registry``   current profiles, history, merges and checks of the registry feed
* ``fills``      current fill state, delays, monthly cost, reconciliation, forecast
* ``approx``     sketch-based dashboards and stratified sampling
* ``exports``    ORC / Parquet / partitioned / catalog-table / JDBC exports
* ``pipeline``   the whole batch job, atomic publishing and incremental refresh
* ``mining``     drug pairs, similar prescribers, segments and models
* ``patients``   adherence, overlapping opioids, fills as of the registry, specialties by drug mix
* ``steps``      every single step of the batch job, runnable on its own
"""

"""salesforge: Bronze, Silver and Gold sales analytics on Spark DataFrames.

Raw CSV drop files become a typed Bronze layer, Bronze is cleaned into Silver,
and Silver feeds the KPI tables of the Gold layer, the SQL catalog and the
dashboard document store.  Every operator is a lazy ``DataFrame -> DataFrame``
function made of built-in Spark expressions; only the jobs in
``salesforge.plans`` and the streams in ``salesforge.streaming`` run actions.
"""

__version__ = "0.1.0"

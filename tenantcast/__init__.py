"""tenantcast: multi-tenant vendor feeds and subscription reporting on Spark.

Every job is a lazy DataFrame transform that serves all tenants at once:
conforming vendor records to fixed positional layouts, selecting each
tenant's latest daily load, monthly subscription reports, audits and
identity work, plus the delimited-file sink and the trigger-driven runs
that publish the feeds.
"""

__version__ = "0.1.0"

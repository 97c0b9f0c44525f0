"""cohortflow: cohort selection and clinical time-series features on Spark.

The package turns warehouse tables of ICU stays, admissions and charted events
into a study cohort, hourly series aligned to each stay's ICU admission,
per-stay training features and outcome summaries.  Every operator is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so the work is
planned by Catalyst and runs wherever the Spark session runs.

Layout:

* ``functions``  column expressions (clock-hour offsets, exact rounding, BMI...)
* ``sources``    declared input schemas, readers, saved-table storage, ingest
* ``operators``  cohort, series, feature, staging, evaluation and audit operators
* ``plans``      the study jobs and reports that compose the operators
* ``streaming``  Structured Streaming versions of the hourly and first-event jobs
"""

from cohortflow.config import StudyConfig

__all__ = ["StudyConfig"]

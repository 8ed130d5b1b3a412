"""carelake: a Spark-native clinical data mart.

From raw hospital extracts (patient registry, encounters, lab orders and claims)
the library loads the current version of every record, derives a star-shaped
mart (patient and calendar dimensions, encounter and lab-order facts, a 30-day
readmission mart and a per-patient journey summary), checks data quality,
answers clinical utilization questions and exports reports.  Every job is a
composition of DataFrame transformations that Spark plans and distributes.
"""

__version__ = "0.1.0"

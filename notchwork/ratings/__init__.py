"""Rating histories, migration and calibration along the rating scale."""

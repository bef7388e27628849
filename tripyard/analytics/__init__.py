"""Ad-hoc analytics on raw trips."""

"""Writers for text reports, CSV reports and committed table snapshots."""

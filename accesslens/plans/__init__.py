"""Jobs over a folder of log tables, and the reference SQL that states their results."""

"""Where rows come from: table catalogs, JDBC scans and the lake itself."""

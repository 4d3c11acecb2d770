"""Reports: feed settings and state, the audit log, the lake's files, and source quality."""

"""Writers and storage: exports, the growing-schema table, shared storage folders."""

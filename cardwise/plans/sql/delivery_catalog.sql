SELECT file_id, client_id, kind, month, is_latest FROM catalog

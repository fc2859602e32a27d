SELECT * FROM docs_rcvd_dedup_lnk WHERE LOG_LNK_DDUP_REFIDS IS NOT NULL AND LOG_LNK_DATA_TYPE_C IN (7)

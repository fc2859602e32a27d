SELECT v.DOCUMENT_ID, v.CONTACT_DATE_REAL, v.LINE, v.VTL_REF_ID, v.VTL_DATETIME, h.PAT_ID
FROM docs_rcvd_vtls v JOIN docs_rcvd h ON h.DOCUMENT_ID = v.DOCUMENT_ID
WHERE h.TYPE_C = 51 AND h.RECORD_STATE_C IS NULL

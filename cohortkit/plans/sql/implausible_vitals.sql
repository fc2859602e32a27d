SELECT DOCUMENT_ID, LINE, VTL_REF_ID, 'WEIGHT' AS Measure, VTL_WEIGHT AS RawValue FROM docs_rcvd_vtls WHERE VTL_WEIGHT > 500
UNION ALL
SELECT DOCUMENT_ID, LINE, VTL_REF_ID, 'TEMP', VTL_TEMP FROM docs_rcvd_vtls WHERE VTL_TEMP > 45 OR VTL_TEMP < 25

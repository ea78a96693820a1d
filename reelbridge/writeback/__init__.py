"""Write-back from the warehouse to the document collection: insight messages, patches and audits."""

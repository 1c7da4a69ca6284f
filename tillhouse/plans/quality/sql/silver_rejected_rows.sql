SELECT unnest(original), motivo FROM ($normalised_sales) WHERE motivo IS NOT NULL

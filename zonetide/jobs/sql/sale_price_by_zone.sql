SELECT anyo, id_barrio, avg(nullif(euros, 'nan'::DOUBLE)) AS precio_compra_venta_m2
FROM precio_compra_venta
WHERE tipo_valor = 'Total. Euros/m2 construït' AND anyo IS NOT NULL AND id_barrio IS NOT NULL
GROUP BY anyo, id_barrio

SELECT anyo, id_barrio, round2[avg(importe_eur_anyo::DOUBLE)] AS importe_eur_anyo
FROM renta
WHERE anyo IS NOT NULL AND id_barrio IS NOT NULL
GROUP BY anyo, id_barrio

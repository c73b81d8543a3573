"""Italian table and column names that existing dashboards depend on."""

from pyspark.sql import DataFrame

from orderloom.vocabulary import DIM_CUSTOMERS, DIM_DATES, DIM_PRODUCTS, FACT

# Maps each Gold table to its dashboard table name and space-separated column names, in schema order.
DASHBOARD_NAMES = {
    DIM_CUSTOMERS: (
        "dim_clienti",
        "Cliente_ID Cliente Partita_IVA Indirizzo CAP Citta Provincia Email Telefono",
    ),
    DIM_PRODUCTS: (
        "dim_articoli",
        "Codice_Articolo Descrizione Categoria Unita_Misura Prezzo_Listino",
    ),
    DIM_DATES: (
        "dim_data",
        "Data Data_ID Anno Trimestre NumeroMese Mese AnnoMese Giorno NomeGiorno",
    ),
    FACT: (
        "fact_ordini",
        "Riga_ID Numero_Ordine Data_Ordine Data_ID Cliente_ID Codice_Articolo Descrizione_Riga Quantita "
        "Prezzo_Unitario Importo_Riga Stato_Validazione Origine_Dati Dati_Incompleti Scostamento_Prezzo_Pct "
        "Data_Elaborazione Documento_Origine Pipeline Versione",
    ),
}


def with_dashboard_names(name: str, df: DataFrame) -> tuple[str, DataFrame]:
    """Return a Gold table's dashboard name and renamed DataFrame. Drops `order_key`, which dashboards do not use."""
    table_name, columns = DASHBOARD_NAMES[name]
    return table_name, df.drop("order_key").toDF(*columns.split())
